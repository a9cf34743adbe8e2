"""The lake's Parquet tables: definitions, idempotent writes, catalog entries and file layout."""
