-- The day facts of every date in the sources.
SELECT DISTINCT state, DATE '2022-03-11' AS as_of, school_date, student_id, e.site_id,
    f.is_present, NULL::BOOLEAN AS is_unreconciled_absence, NULL::BOOLEAN AS is_excused,
    t.is_tardy, include_student, academic_year, is_regular_year, is_expeditions
FROM ${enrolments} e
LEFT JOIN ${feed_presence} f USING (state, sis_student_id, school_date)
LEFT JOIN ${first_period_tardy} t USING (student_id, school_date)
