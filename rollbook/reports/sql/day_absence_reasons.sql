SELECT student_id, school_date, site_id, count(period_order) AS num_periods_absent,
    CASE
        WHEN bool_or(is_unreconciled_absence) THEN true
        WHEN bool_and(is_unreconciled_absence IS FALSE) THEN false
    END AS is_unreconciled_absence,
    CASE
        WHEN bool_or(NOT is_excused) THEN false
        WHEN bool_and(is_excused IS TRUE) THEN true
    END AS is_excused
FROM (
    SELECT student_id, school_date, site_id FROM attendance_history WHERE student_id IS NOT NULL
    GROUP BY ALL HAVING NOT bool_or(is_present)
)
LEFT JOIN (FROM ${period_marks_upsert} WHERE NOT is_present)
    USING (student_id, school_date, site_id)
GROUP BY student_id, school_date, site_id
