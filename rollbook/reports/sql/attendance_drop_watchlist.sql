WITH drops AS (
    SELECT DISTINCT site_id, student_id,
        pct_periods_present_ytd, pct_periods_present_prior_5_school_days,
        round(pct_periods_present_ytd - pct_periods_present_prior_5_school_days, 1) AS drop_points
    FROM ${enrolled_at_open_sites}
    JOIN ${period_rates_ytd} USING (student_id, school_date)
    JOIN ${period_rates_trailing} USING (student_id, school_date)
    WHERE school_date = DATE '2022-02-09' AND site_id != 1
)
SELECT site_id,
    row_number() OVER (PARTITION BY site_id ORDER BY drop_points DESC, student_id) AS site_rank,
    * EXCLUDE (site_id)
FROM drops
WHERE drop_points > 0
QUALIFY site_rank <= 10
