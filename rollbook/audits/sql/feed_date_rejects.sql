SELECT state, raw_date, count(*) AS num_rows, count(DISTINCT sis_student_id) AS num_students
FROM ${feed_records}
WHERE school_date IS NULL
GROUP BY ALL
