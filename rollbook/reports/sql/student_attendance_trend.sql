SELECT * REPLACE (
    CASE WHEN abs(points_per_30_days) < 1e-9 THEN 0 ELSE points_per_30_days END
        AS points_per_30_days
)
FROM (
    SELECT student_id, academic_year, count(*) AS num_days,
        count(*) FILTER (is_present) / count(*) AS present_share,
        3000 * regr_slope(is_present::INT, school_date - DATE '2022-01-01') AS points_per_30_days
    FROM ${student_days}
    WHERE is_present IS NOT NULL
    GROUP BY ALL
)
WHERE num_days >= 10
