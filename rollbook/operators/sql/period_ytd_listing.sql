WITH taken AS (
    FROM period_attendance WHERE academic_year = 2022 AND school_date <= DATE '2022-02-09'
), totals AS (
    SELECT student_id, count(*) AS marks, count(*) FILTER (is_present) AS present
    FROM taken
    GROUP BY ALL
)
SELECT
    row_number() OVER (
        ORDER BY as_of NULLS LAST, school_date DESC, d.student_id NULLS LAST, site_id NULLS LAST
    ) AS row_position,
    d.*, marks AS num_periods_ytd, present AS num_periods_present_ytd,
    round(100.0 * present / nullif(marks, 0), 1)::DOUBLE AS pct_periods_present_ytd
FROM (SELECT DISTINCT as_of, school_date, student_id, site_id FROM taken) d
JOIN totals t ON d.student_id IS NOT DISTINCT FROM t.student_id
