SELECT site_id, school_date, count(DISTINCT student_id) AS num_students,
    count(DISTINCT student_id) FILTER (is_present AND is_tardy) AS num_tardy,
    round(100.0 * num_tardy / nullif(num_students, 0), 1)::DOUBLE AS pct_tardy
FROM period_attendance
JOIN ${open_site_days} USING (site_id, school_date)
WHERE period_order = 1 AND student_id IS NOT NULL
GROUP BY site_id, school_date
