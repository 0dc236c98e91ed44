SELECT school_date, count(*) AS num_rows, count(*) FILTER (as_of > school_date) AS num_late,
    max(as_of) AS last_as_of
FROM (SELECT DISTINCT * FROM period_attendance)
GROUP BY ALL
