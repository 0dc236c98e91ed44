SELECT DISTINCT state, school_date, student_id, site_id, include_student, is_expeditions
FROM ${enrolments}
