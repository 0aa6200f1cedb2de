"""Order data sources: Parquet tables, JSON Lines files and the paginated order API."""
