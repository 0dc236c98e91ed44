SELECT d.student_id, d.school_date, count(*) AS num_days,
    round(100.0 * count(*) FILTER (is_present) / count(*), 1)::DOUBLE
        AS pct_days_present_prior_5_school_days,
    round(100.0 * count(*) FILTER (is_present AND is_tardy) / count(*), 1)::DOUBLE
        AS pct_days_tardy_prior_5_school_days
FROM (SELECT DISTINCT student_id, school_date FROM attendance_history) d
JOIN attendance_history r
    ON r.student_id = d.student_id AND r.school_date <= d.school_date
JOIN ${trailing_windows} w
    ON w.site_id = r.site_id AND w.school_date = r.school_date AND w.run_date = d.school_date
WHERE r.school_date = d.school_date OR r.academic_year = year(d.school_date + INTERVAL 6 MONTH)
GROUP BY d.student_id, d.school_date
HAVING max(r.school_date) = d.school_date
