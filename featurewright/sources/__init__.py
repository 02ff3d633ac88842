"""Sources: Parquet tables and raw CSV export lines."""
