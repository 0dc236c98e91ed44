WITH counted AS (
    SELECT site_id, year(school_date + INTERVAL 6 MONTH) AS year_of_date,
        count(*) FILTER (is_expeditions) AS num_expeditions,
        count(*) FILTER (NOT is_expeditions) AS num_ordinary,
        count(*) FILTER (is_expeditions AND is_present) AS present_away,
        count(*) FILTER (NOT is_expeditions AND is_present) AS present_home,
        count(*) FILTER (is_expeditions AND is_present AND is_tardy) AS tardy_away,
        count(*) FILTER (NOT is_expeditions AND is_present AND is_tardy) AS tardy_home
    FROM attendance_history
    WHERE is_expeditions IS NOT NULL
    GROUP BY ALL
)
SELECT site_id, year_of_date AS academic_year, num_expeditions, num_ordinary,
    round(100.0 * present_away / nullif(num_expeditions, 0), 1)::DOUBLE AS pct_present_expeditions,
    round(100.0 * present_home / nullif(num_ordinary, 0), 1)::DOUBLE AS pct_present_ordinary,
    round(100.0 * tardy_away / nullif(num_expeditions, 0), 1)::DOUBLE AS pct_tardy_expeditions,
    round(100.0 * tardy_home / nullif(num_ordinary, 0), 1)::DOUBLE AS pct_tardy_ordinary
FROM counted
