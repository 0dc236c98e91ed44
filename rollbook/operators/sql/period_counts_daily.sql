SELECT student_id, school_date,
    count(*) AS num_periods_today,
    count(*) FILTER (is_present) AS num_periods_present_today,
    count(*) FILTER (is_present AND is_tardy) AS num_periods_present_tardy_today,
    count(*) FILTER (is_present AND is_tardy IS NOT TRUE) AS num_periods_present_not_tardy_today,
    count(*) FILTER (NOT is_present) AS num_periods_absent_today,
    count(*) FILTER (NOT is_present AND is_unreconciled_absence)
        AS num_periods_absent_unreconciled_today,
    count(*) FILTER (NOT is_present AND is_excused) AS num_periods_absent_excused_today,
    count(*) FILTER (NOT is_present AND NOT is_excused) AS num_periods_absent_unexcused_today
FROM period_attendance
WHERE student_id IS NOT NULL AND school_date IS NOT NULL
GROUP BY ALL
