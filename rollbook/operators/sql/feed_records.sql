-- Every row of both feeds, with its state and its date if that is readable.
SELECT state, _studentid AS sis_student_id, _calendardate AS raw_date,
    ${spelt_date} AS school_date,
    _pctdayposattpct AS pct_attended, _attendancevalue AS share_attended
FROM (
    SELECT 'CA' AS state, * FROM sis_feed_ca
    UNION ALL
    SELECT 'WA' AS state, * FROM sis_feed_wa
)
