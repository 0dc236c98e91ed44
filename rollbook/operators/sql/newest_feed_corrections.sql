-- The winning change of each feed record, and the number of its changes.
SELECT state, _studentid AS sis_student_id, school_date, change_id, is_deleted,
    _pctdayposattpct AS pct_attended, _attendancevalue AS share_attended,
    count(DISTINCT change_id) OVER record AS num_changes
FROM (SELECT *, ${spelt_date} AS school_date FROM sis_corrections)
WHERE _studentid IS NOT NULL AND school_date IS NOT NULL
WINDOW record AS (PARTITION BY state, _studentid, school_date)
QUALIFY row_number() OVER (record ORDER BY changed_at DESC, change_id DESC) = 1
