"""Data sources and sinks: Parquet tables, file streams, the store and relational databases."""
