"""Readers and writers: Parquet, delimited files, JDBC, catalog tables, bronze, cursor state."""
