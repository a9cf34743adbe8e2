"""Data lake jobs: setup, publishing, scoring, audits, dashboards and the daily pipeline."""
