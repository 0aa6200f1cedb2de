"""Storage layer: date-partitioned Parquet tables, CSV exports and the shared working directory."""
