WITH days AS (
    SELECT student_id, site_id, school_date, bool_or(is_present) AS is_present,
        year(school_date + INTERVAL 6 MONTH) AS academic_year,
        date_trunc('month', school_date)::DATE AS month_start
    FROM attendance_history
    WHERE student_id IS NOT NULL AND include_student AND is_regular_year
    GROUP BY student_id, site_id, school_date
)
SELECT
    CASE grouping(site_id, month_start)
        WHEN 0 THEN 'site_month' WHEN 1 THEN 'site_year' ELSE 'year'
    END AS report_level,
    academic_year, site_id, month_start,
    count(DISTINCT school_date) AS num_dates, count(*) AS num_enrolled_days,
    count(*) FILTER (is_present) AS num_present_days,
    num_present_days / num_dates AS average_daily_attendance,
    round(100.0 * num_present_days / nullif(num_enrolled_days, 0), 1)::DOUBLE AS pct_present
FROM days
GROUP BY academic_year, ROLLUP (site_id, month_start)
