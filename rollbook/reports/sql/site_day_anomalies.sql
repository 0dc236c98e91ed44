WITH shares AS (
    SELECT site_id, school_date, count(*) FILTER (NOT is_present) / count(*) AS absent_share
    FROM attendance_history
    WHERE is_present IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *,
        list(absent_share) OVER (
            PARTITION BY site_id ORDER BY school_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
        ) AS earlier
    FROM shares
)
SELECT site_id, school_date, absent_share,
    CASE WHEN len(earlier) = 20 THEN list_avg(earlier) END AS baseline_share,
    CASE
        WHEN baseline_share IS NULL OR list_unique(earlier) = 1 THEN NULL
        WHEN abs(absent_share - baseline_share) < 1e-12 THEN 0
        ELSE (absent_share - baseline_share) / list_stddev_samp(earlier)
    END AS z_score
FROM compared
