-- The rows that loading the enclosing query's run_dates in order writes, given its source_facts.
WITH facts AS MATERIALIZED (
    SELECT * FROM source_facts WHERE school_date IN (FROM run_dates)
), loaded AS (
    SELECT * EXCLUDE (state) FROM facts
    UNION ALL
    SELECT * FROM stored WHERE school_date NOT IN (FROM run_dates)
)
FROM ${facts_with_metrics}
