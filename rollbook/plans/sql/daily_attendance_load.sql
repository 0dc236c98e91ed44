WITH run_dates AS MATERIALIZED (
    SELECT run_date FROM ${run_date_gate}
    WHERE decision = 'run' AND run_date = DATE '2022-02-09'
),
stored AS (FROM attendance_history),
source_facts AS ${all_day_facts}
SELECT * FROM ${snapshots_of_run_dates}
UNION ALL BY NAME
SELECT * FROM stored WHERE school_date NOT IN (FROM run_dates)
