SELECT school_date, site_id, count(*) AS num_rows, count(*) FILTER (is_present) AS num_present
FROM attendance_history
WHERE school_date != DATE '2022-02-09'
GROUP BY ALL
