SELECT state, sis_student_id, school_date,
    CASE state WHEN 'CA' THEN pct_attended > 0 ELSE share_attended >= 0.5 END AS is_present
FROM ${feed_records}
WHERE school_date IS NOT NULL
