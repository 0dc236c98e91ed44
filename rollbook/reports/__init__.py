"""Site and student reports built from history and period marks."""
