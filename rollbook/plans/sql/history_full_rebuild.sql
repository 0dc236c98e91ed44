WITH run_dates AS MATERIALIZED (
    SELECT run_date FROM ${run_date_gate}
    WHERE decision = 'run'
),
source_facts AS ${all_day_facts},
stored AS (SELECT * EXCLUDE (state) FROM source_facts WHERE false)
SELECT * FROM ${snapshots_of_run_dates}
