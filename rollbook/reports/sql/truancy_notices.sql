SELECT student_id, year(school_date + INTERVAL 6 MONTH) AS academic_year,
    row_number() OVER (PARTITION BY student_id, academic_year ORDER BY school_date) AS threshold,
    school_date AS reached_on, min(site_id) AS site_id
FROM ${mark_verdicts}
WHERE is_unexcused
GROUP BY student_id, school_date
QUALIFY threshold IN (3, 6, 9)
