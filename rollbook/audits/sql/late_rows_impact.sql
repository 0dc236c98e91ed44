WITH counted AS (
    SELECT student_id,
        count(*) FILTER (NOT is_late) AS num_known, count(*) FILTER (is_late) AS num_late,
        count(*) FILTER (is_present AND NOT is_late) AS present_then,
        count(*) FILTER (is_present) AS present_now
    FROM (SELECT *, coalesce(as_of > DATE '2022-02-09', false) AS is_late FROM period_attendance)
    WHERE student_id IS NOT NULL AND academic_year = 2022 AND school_date <= DATE '2022-02-09'
    GROUP BY ALL
)
SELECT student_id, num_known, num_late,
    round(100.0 * present_then / nullif(num_known, 0), 1)::DOUBLE AS pct_present_known,
    round(100.0 * present_now / nullif(num_known + num_late, 0), 1)::DOUBLE AS pct_present_now
FROM counted
WHERE num_late > 0
