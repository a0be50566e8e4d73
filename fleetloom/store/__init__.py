"""Storage layer for ingested telemetry: Parquet tables with atomic commits and SQL access."""
