SELECT * FROM ${period_counts_daily}
