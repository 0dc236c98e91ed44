SELECT state, date_trunc('month', school_date)::DATE AS month_start, count(*) AS num_rows,
    round(100.0 * count(*) FILTER (pct_attended > 0) / count(*), 1)::DOUBLE
        AS pct_present_ca_rule,
    round(100.0 * count(*) FILTER (share_attended >= 0.5) / count(*), 1)::DOUBLE
        AS pct_present_wa_rule,
    count(*) FILTER ((pct_attended > 0) != (share_attended >= 0.5)) AS num_disagree
FROM ${feed_records}
WHERE school_date IS NOT NULL
GROUP BY ALL
