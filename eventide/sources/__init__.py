"""Input tables: declared schemas, valid rows, and persistent parquet tables the jobs maintain."""
