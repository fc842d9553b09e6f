"""Readers and writers: Parquet tables, uploaded files and archives, CSV and XLSX exports."""
