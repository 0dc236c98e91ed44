WITH first_corrected AS (SELECT min(school_date) FROM ${newest_feed_corrections}),
run_dates AS MATERIALIZED (
    SELECT run_date FROM ${run_date_gate}
    WHERE decision = 'run' AND run_date BETWEEN (FROM first_corrected) AND DATE '2022-03-11'
),
stored AS (FROM attendance_history),
corrected AS MATERIALIZED (
    SELECT state, sis_student_id AS _studentid, school_date::VARCHAR AS _calendardate,
        pct_attended AS _pctdayposattpct, share_attended AS _attendancevalue
    FROM ${feed_corrections_merge}
),
source_facts AS (
    WITH sis_feed_ca AS (SELECT * EXCLUDE (state) FROM corrected WHERE state = 'CA'),
    sis_feed_wa AS (SELECT * EXCLUDE (state) FROM corrected WHERE state = 'WA')
    FROM ${all_day_facts}
)
SELECT * FROM ${snapshots_of_run_dates}
UNION ALL BY NAME
SELECT * FROM stored
WHERE school_date >= (FROM first_corrected) AND school_date NOT IN (FROM run_dates)
