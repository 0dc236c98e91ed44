WITH last_days AS (
    SELECT site_id, school_date AS last_school_day, count(*) AS num_rows, max(as_of) AS last_as_of
    FROM ${latest_attendance_view}
    GROUP BY ALL
)
SELECT *,
    (
        SELECT count(*) FROM ${open_site_days} o
        WHERE o.site_id = l.site_id
            AND o.school_date > last_school_day AND o.school_date <= DATE '2022-03-11'
    ) AS school_days_behind
FROM last_days l
