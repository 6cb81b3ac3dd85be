"""Data sources and sinks: Parquet tables, CSV landing files, the message bus and databases."""
