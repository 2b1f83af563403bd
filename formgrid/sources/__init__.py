"""Readers for Parquet extracts, relational databases, stored SQL scripts and workbooks."""
