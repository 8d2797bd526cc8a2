"""Readers and writers for CSV extracts, Parquet tables, published outputs and JDBC."""
