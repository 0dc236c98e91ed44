"""School attendance on Spark: daily snapshots, snapshot history and supporting jobs."""
