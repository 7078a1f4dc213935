"""Where raw data comes from and where results go: Parquet tables, landed
CSV/JSON files, versioned snapshots and published tables."""
