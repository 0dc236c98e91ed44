SELECT school_date, site_id, count(*) AS num_rows, count(*) FILTER (is_present) AS num_present,
    sum(num_periods_today)::BIGINT AS num_periods,
    avg(pct_days_present_ytd) AS mean_pct_days_present_ytd
FROM ${backfilled_history}
GROUP BY ALL
