"""Jobs that modify stored tables: loads, backfills, merges, ingestion and repairs."""
