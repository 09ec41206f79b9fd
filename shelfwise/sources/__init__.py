"""Readers and writers: Parquet tables, raw text extracts and workbooks."""
