WITH stored AS (
    SELECT school_date, student_id, site_id, bool_or(is_present) AS stored_present,
        list_sort(list(DISTINCT concat(is_present, '/', is_tardy))) AS outcomes
    FROM attendance_history
    GROUP BY ALL
), fresh AS (
    SELECT school_date, student_id, site_id, bool_or(is_present) AS fresh_present,
        list_sort(list(DISTINCT concat(is_present, '/', is_tardy))) AS outcomes
    FROM ${all_day_facts}
    WHERE school_date IN (SELECT school_date FROM attendance_history)
    GROUP BY ALL
)
SELECT school_date, student_id, site_id,
    CASE
        WHEN fresh.outcomes IS NULL THEN 'only_stored'
        WHEN stored.outcomes IS NULL THEN 'only_in_sources'
        ELSE 'changed'
    END AS drift,
    stored_present, fresh_present
FROM stored
FULL JOIN fresh USING (school_date, student_id, site_id)
WHERE student_id IS NOT NULL AND stored.outcomes IS DISTINCT FROM fresh.outcomes
