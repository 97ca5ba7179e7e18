"""Readers and writers: Parquet tables, text folders, message logs and JDBC tables."""
