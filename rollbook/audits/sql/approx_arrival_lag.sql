SELECT site_id, count(*) AS num_rows, count(lag) AS num_late,
    quantile_disc(lag, 0.5) AS p50_lag, quantile_disc(lag, 0.9) AS p90_lag,
    quantile_disc(lag, 0.95) AS p95_lag, max(lag) AS max_lag
FROM (
    SELECT *, CASE WHEN as_of > school_date THEN as_of - school_date END AS lag
    FROM period_attendance
)
WHERE site_id IS NOT NULL AND as_of IS NOT NULL AND school_date IS NOT NULL
GROUP BY ALL
