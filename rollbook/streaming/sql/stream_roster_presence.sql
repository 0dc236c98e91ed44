SELECT state, school_date, student_id, site_id, bool_or(is_present) AS is_present
FROM student_roster
LEFT JOIN ${feed_presence} USING (state, sis_student_id, school_date)
WHERE state IN ('CA', 'WA')
    AND school_date IS NOT NULL AND student_id IS NOT NULL AND site_id IS NOT NULL
GROUP BY ALL
