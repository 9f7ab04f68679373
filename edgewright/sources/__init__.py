"""Readers and writers: Parquet source tables, the raw extract dialects, import files, typed
stages and versioned outputs, and JDBC range reads."""
