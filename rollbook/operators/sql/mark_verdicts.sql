-- Whether each mark, as last delivered, was attended or an unexcused absence.
SELECT student_id, school_date, site_id, period_order,
    bool_or(is_present IS TRUE) AS is_attended,
    bool_and(is_present IS FALSE AND is_excused IS FALSE) AS is_unexcused
FROM ${latest_mark_rows}
GROUP BY ALL
