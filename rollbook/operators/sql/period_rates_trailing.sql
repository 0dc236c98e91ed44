SELECT d.student_id, d.school_date, count(*) AS num_periods,
    round(100.0 * count(*) FILTER (is_present) / count(*), 1)::DOUBLE
        AS pct_periods_present_prior_5_school_days,
    round(100.0 * count(*) FILTER (is_present AND is_tardy) / count(*), 1)::DOUBLE
        AS pct_periods_present_tardy_prior_5_school_days,
    round(100.0 * count(*) FILTER (NOT is_present) / count(*), 1)::DOUBLE
        AS pct_periods_absent_prior_5_school_days,
    round(100.0 * count(*) FILTER (NOT is_present AND is_excused) / count(*), 1)::DOUBLE
        AS pct_periods_absent_excused_prior_5_school_days,
    round(100.0 * count(*) FILTER (NOT is_present AND NOT is_excused) / count(*), 1)::DOUBLE
        AS pct_periods_absent_unexcused_prior_5_school_days
FROM (SELECT DISTINCT student_id, school_date FROM period_attendance) d
JOIN period_attendance r
    ON r.student_id = d.student_id AND r.school_date <= d.school_date
JOIN ${trailing_windows} w
    ON w.site_id = r.site_id AND w.school_date = r.school_date AND w.run_date = d.school_date
WHERE r.academic_year = year(d.school_date + INTERVAL 6 MONTH)
GROUP BY d.student_id, d.school_date
HAVING max(r.school_date) = d.school_date
