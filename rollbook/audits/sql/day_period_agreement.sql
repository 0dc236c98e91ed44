WITH days AS (
    SELECT student_id, site_id, school_date,
        CASE bool_or(is_present) WHEN true THEN 'present' WHEN false THEN 'absent' END AS verdict
    FROM attendance_history
    WHERE student_id IS NOT NULL
    GROUP BY ALL
), marks AS (
    SELECT student_id, site_id, school_date,
        CASE
            WHEN count(DISTINCT is_present) = 2 THEN 'mixed'
            WHEN bool_and(is_present) THEN 'all_present'
            ELSE 'all_absent'
        END AS verdict
    FROM period_attendance
    WHERE is_present IS NOT NULL
    GROUP BY ALL
)
SELECT site_id, coalesce(days.verdict, 'unknown') AS day_status,
    coalesce(marks.verdict, 'no_marks') AS period_status, count(*) AS num_student_days
FROM days
LEFT JOIN marks USING (student_id, site_id, school_date)
GROUP BY ALL
