-- One verdict per student and date of history.
SELECT student_id, school_date, bool_or(is_present) AS is_present, min(site_id) AS site_id,
    year(school_date + INTERVAL 6 MONTH) AS academic_year
FROM attendance_history
WHERE student_id IS NOT NULL
GROUP BY student_id, school_date
