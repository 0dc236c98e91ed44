SELECT site_id, school_date, count(*) AS num_rows,
    count(*) FILTER (is_present) AS num_present,
    count(*) FILTER (NOT is_present) AS num_absent,
    count(*) FILTER (is_present IS NULL) AS num_unknown,
    count(*) FILTER (is_present AND is_tardy) AS num_tardy,
    round(100.0 * num_present / nullif(num_rows, 0), 1)::DOUBLE AS pct_present,
    round(100.0 * num_tardy / nullif(num_rows, 0), 1)::DOUBLE AS pct_tardy
FROM attendance_history
GROUP BY site_id, school_date
