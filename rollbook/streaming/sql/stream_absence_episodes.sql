WITH days AS (
    SELECT student_id, school_date, count(*) AS absences,
        school_date - lag(school_date) OVER (PARTITION BY student_id ORDER BY school_date) AS gap
    FROM period_attendance
    WHERE NOT is_present AND student_id IS NOT NULL AND school_date IS NOT NULL
    GROUP BY student_id, school_date
), grouped AS (
    SELECT *, max(school_date) FILTER (gap IS NULL OR gap > 3)
        OVER (PARTITION BY student_id ORDER BY school_date) AS first_date
    FROM days
)
SELECT student_id, first_date, max(school_date) AS last_date, count(*) AS num_days,
    sum(absences)::BIGINT AS num_periods
FROM grouped
GROUP BY ALL
