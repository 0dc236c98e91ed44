WITH days AS (
    SELECT site_id, calendar_date, bool_or(is_school_day IS TRUE) AS is_open,
        year(calendar_date + INTERVAL 6 MONTH) AS academic_year
    FROM school_calendar
    WHERE site_id IS NOT NULL AND calendar_date IS NOT NULL
    GROUP BY site_id, calendar_date
)
SELECT d.site_id, d.calendar_date, d.is_open, d.academic_year,
    count(*) FILTER (
        o.is_open AND o.academic_year = d.academic_year AND o.calendar_date <= d.calendar_date
    ) AS school_day_number,
    CASE WHEN d.calendar_date <= DATE '2022-02-09' AND bool_or(o.calendar_date = DATE '2022-02-09')
        THEN count(*) FILTER (
            o.is_open AND o.calendar_date > d.calendar_date AND o.calendar_date <= DATE '2022-02-09'
        )
    END AS school_days_to_run
FROM days d
JOIN days o USING (site_id)
GROUP BY d.site_id, d.calendar_date, d.is_open, d.academic_year
