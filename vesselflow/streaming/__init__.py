"""Structured Streaming jobs. Each resumes from its checkpoint, processes all available data and stops.

A micro-batch may contain any number of complete ingestion batches without affecting the results.
Spark replays an interrupted micro-batch, so every write is keyed by the micro-batch ID (run number).
"""
