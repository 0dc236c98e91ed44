WITH corrected AS MATERIALIZED (
    SELECT state, sis_student_id AS _studentid, school_date::VARCHAR AS _calendardate,
        pct_attended AS _pctdayposattpct, share_attended AS _attendancevalue
    FROM ${feed_corrections_merge}
), eligible AS MATERIALIZED (
    SELECT run_date AS school_date FROM ${run_date_gate}
    WHERE decision = 'run' AND run_date IN (SELECT school_date FROM attendance_history)
)
FROM (
    WITH sis_feed_ca AS (SELECT * EXCLUDE (state) FROM corrected WHERE state = 'CA'),
    sis_feed_wa AS (SELECT * EXCLUDE (state) FROM corrected WHERE state = 'WA'),
    starts AS (
        SELECT student_id, min(school_date) AS start_date
        FROM ${history_drift} SEMI JOIN eligible USING (school_date) GROUP BY ALL
    ), replaced AS MATERIALIZED (
        SELECT student_id, school_date FROM starts JOIN eligible ON school_date >= start_date
    ), facts AS MATERIALIZED (
        FROM ${all_day_facts} SEMI JOIN replaced USING (student_id, school_date)
    ), kept AS (
        FROM attendance_history ANTI JOIN replaced USING (student_id, school_date)
    ), loaded AS (
        SELECT * EXCLUDE (state) FROM facts UNION ALL FROM kept
    )
    SELECT * FROM ${facts_with_metrics}
    UNION ALL BY NAME
    SELECT * FROM kept
)
