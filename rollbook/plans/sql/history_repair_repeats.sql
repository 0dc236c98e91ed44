SELECT school_date, site_id, sum(copies)::BIGINT AS num_rows_before, count(*) AS num_rows_after,
    min(newest) AS first_as_of
FROM (
    SELECT * EXCLUDE (as_of), count(*) AS copies, max(as_of) AS newest
    FROM attendance_history
    GROUP BY ALL
)
GROUP BY ALL
