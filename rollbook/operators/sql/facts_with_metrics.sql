-- The enclosing query's facts as snapshot rows, given all rows that history holds once loaded.
WITH covered AS (
    SELECT state, student_id, school_date AS run_date, site_id, school_date, is_present, is_tardy
    FROM facts
    UNION ALL
    SELECT state, student_id, f.school_date, h.site_id, h.school_date, h.is_present, h.is_tardy
    FROM (SELECT DISTINCT state, student_id, school_date FROM facts) f
    JOIN loaded h USING (student_id)
    WHERE h.school_date < f.school_date AND h.academic_year = year(f.school_date + INTERVAL 6 MONTH)
), whole_year AS (
    SELECT state, student_id, run_date AS school_date,
        round(100.0 * count(*) FILTER (is_present) / count(*), 1)::DOUBLE
            AS pct_days_present_ytd,
        round(100.0 * count(*) FILTER (is_present AND is_tardy) / count(*), 1)::DOUBLE
            AS pct_days_tardy_ytd
    FROM covered
    GROUP BY state, student_id, run_date
), last_days AS (
    SELECT state, student_id, run_date AS school_date,
        round(100.0 * count(*) FILTER (is_present) / count(*), 1)::DOUBLE
            AS pct_days_present_prior_5_school_days,
        round(100.0 * count(*) FILTER (is_present AND is_tardy) / count(*), 1)::DOUBLE
            AS pct_days_tardy_prior_5_school_days
    FROM covered
    JOIN ${trailing_windows} USING (site_id, run_date, school_date)
    GROUP BY state, student_id, run_date
)
SELECT * EXCLUDE (state)
FROM facts
LEFT JOIN ${period_counts_daily} USING (student_id, school_date)
LEFT JOIN whole_year USING (state, student_id, school_date)
LEFT JOIN last_days USING (state, student_id, school_date)
LEFT JOIN (SELECT * EXCLUDE (num_periods) FROM ${period_rates_ytd})
    USING (student_id, school_date)
LEFT JOIN (SELECT * EXCLUDE (num_periods) FROM ${period_rates_trailing})
    USING (student_id, school_date)
