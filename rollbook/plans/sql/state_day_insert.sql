WITH run_dates AS (SELECT DATE '2022-02-09'),
stored AS (FROM attendance_history),
source_facts AS (FROM ${all_day_facts} WHERE state = 'WA')
SELECT * FROM ${snapshots_of_run_dates}
UNION ALL BY NAME
SELECT * FROM stored WHERE school_date IN (FROM run_dates)
