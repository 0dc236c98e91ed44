SELECT DISTINCT school_date, student_id, site_id, is_tardy
FROM period_attendance
JOIN ${open_site_days} USING (site_id, school_date)
WHERE period_order = 1 AND student_id IS NOT NULL
