WITH days AS (
    SELECT site_id, student_id, school_date,
        CASE
            WHEN bool_or(is_present AND is_tardy) THEN 'T'
            WHEN bool_or(is_present) THEN 'P'
            WHEN bool_or(NOT is_present) THEN 'A'
            ELSE 'U'
        END AS code
    FROM attendance_history
    WHERE student_id IS NOT NULL AND isodow(school_date) <= 5
    GROUP BY ALL
)
SELECT site_id, student_id, date_trunc('week', school_date)::DATE AS week_start,
    max(code) FILTER (isodow(school_date) = 1) AS monday,
    max(code) FILTER (isodow(school_date) = 2) AS tuesday,
    max(code) FILTER (isodow(school_date) = 3) AS wednesday,
    max(code) FILTER (isodow(school_date) = 4) AS thursday,
    max(code) FILTER (isodow(school_date) = 5) AS friday
FROM days
GROUP BY ALL
