WITH winners AS ${newest_feed_corrections}
SELECT state, sis_student_id, school_date, pct_attended, share_attended, NULL::BIGINT AS change_id
FROM ${feed_records}
ANTI JOIN winners USING (state, sis_student_id, school_date)
WHERE sis_student_id IS NOT NULL AND school_date IS NOT NULL
UNION ALL
SELECT state, sis_student_id, school_date, pct_attended, share_attended, change_id
FROM winners
WHERE NOT is_deleted
