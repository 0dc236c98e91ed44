SELECT student_id, academic_year, max(school_date) AS last_school_date, count(*) AS num_periods,
    round(100.0 * count(*) FILTER (is_present) / count(*), 1)::DOUBLE
        AS pct_periods_present_ytd,
    round(100.0 * count(*) FILTER (is_present AND is_tardy) / count(*), 1)::DOUBLE
        AS pct_periods_present_tardy_ytd,
    round(100.0 * count(*) FILTER (NOT is_present) / count(*), 1)::DOUBLE
        AS pct_periods_absent_ytd,
    round(100.0 * count(*) FILTER (NOT is_present AND is_excused) / count(*), 1)::DOUBLE
        AS pct_periods_absent_excused_ytd,
    round(100.0 * count(*) FILTER (NOT is_present AND NOT is_excused) / count(*), 1)::DOUBLE
        AS pct_periods_absent_unexcused_ytd
FROM period_attendance
WHERE student_id IS NOT NULL AND academic_year IS NOT NULL AND school_date IS NOT NULL
GROUP BY ALL
