SELECT *, rank() OVER (PARTITION BY site_id ORDER BY pct_absent DESC) AS absence_rank
FROM (
    SELECT site_id, isodow(school_date) AS iso_weekday, period_order, count(*) AS num_periods,
        round(100.0 * count(*) FILTER (NOT is_present) / count(*), 1)::DOUBLE AS pct_absent,
        round(100.0 * count(*) FILTER (is_present AND is_tardy) / count(*), 1)::DOUBLE
            AS pct_present_tardy
    FROM period_attendance
    WHERE site_id IS NOT NULL AND school_date IS NOT NULL AND period_order IS NOT NULL
    GROUP BY ALL
)
