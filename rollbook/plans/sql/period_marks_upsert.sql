SELECT *
FROM ${latest_mark_rows}
QUALIFY row_number() OVER (
    PARTITION BY student_id, school_date, site_id, period_order
    ORDER BY is_present DESC NULLS LAST, is_tardy DESC NULLS LAST, is_excused DESC NULLS LAST,
        is_unreconciled_absence DESC NULLS LAST, academic_year DESC NULLS LAST
) = 1
