WITH dates AS (
    SELECT unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY))::DATE
        AS run_date
    FROM school_calendar
    WHERE site_id IS NOT NULL
), open_days AS ${open_site_days},
years AS (
    SELECT year(school_date + INTERVAL 6 MONTH) AS academic_year,
        min(school_date) AS first_day, max(school_date) AS last_day
    FROM open_days
    GROUP BY 1
), counted AS (
    SELECT run_date, year(run_date + INTERVAL 6 MONTH) AS academic_year,
        (SELECT count(*) FROM open_days WHERE school_date = run_date) AS num_open_sites,
        (SELECT count(*) FROM period_attendance WHERE school_date = run_date) AS num_period_rows
    FROM dates
)
SELECT counted.*,
    CASE
        WHEN first_day IS NULL OR run_date < first_day OR run_date > last_day THEN 'out_of_year'
        WHEN isodow(run_date) IN (6, 7) THEN 'weekend'
        WHEN num_open_sites > 0 AND num_period_rows = 0 THEN 'wait'
        ELSE 'run'
    END AS decision
FROM counted
LEFT JOIN years USING (academic_year)
