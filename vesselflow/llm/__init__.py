"""Operators that prepare a text corpus for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, each input row produces one output row, empty
input produces empty output, and extra columns are ignored regardless of name. Operators that pass
documents through preserve extra columns, but overwrite any that share a name with an output column.
Invalid UTF-8 bytes are decoded as U+FFFD, but are preserved in text that passes through unchanged.
"""
