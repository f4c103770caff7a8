"""Sinks: Parquet tables in a warehouse folder, written append, create-once or
overwrite, and replacement of a table by a durably staged copy."""
