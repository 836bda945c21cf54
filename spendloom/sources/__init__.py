"""Readers and writers: Parquet inputs, CSV and XLSX exports, the table store and databases."""
