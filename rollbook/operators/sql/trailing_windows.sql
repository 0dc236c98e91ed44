-- Each site's listed dates that are fewer than five school days before a listed run date.
WITH days AS (
    SELECT site_id, calendar_date,
        sum(bool_or(is_school_day IS TRUE)::INT)
            OVER (PARTITION BY site_id ORDER BY calendar_date) AS open_so_far
    FROM school_calendar
    WHERE calendar_date IS NOT NULL
    GROUP BY site_id, calendar_date
)
SELECT site_id, run.calendar_date AS run_date, past.calendar_date AS school_date
FROM days run
JOIN days past USING (site_id)
WHERE past.calendar_date <= run.calendar_date AND run.open_so_far - past.open_so_far < 5
