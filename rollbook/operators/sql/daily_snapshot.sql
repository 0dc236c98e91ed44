WITH run_dates AS (SELECT DATE '2022-02-09'),
stored AS (FROM attendance_history),
source_facts AS ${all_day_facts}
SELECT * FROM ${snapshots_of_run_dates} ORDER BY site_id, student_id
