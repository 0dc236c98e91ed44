WITH unsettled AS (
    SELECT DISTINCT student_id, school_date, site_id, period_order
    FROM ${latest_mark_rows}
    WHERE NOT is_present AND is_unreconciled_absence AND school_date <= DATE '2022-03-11'
), aged AS (
    SELECT *,
        (
            SELECT count(*) FROM ${open_site_days} o
            WHERE o.site_id = u.site_id
                AND o.school_date > u.school_date AND o.school_date <= DATE '2022-03-11'
        ) AS age
    FROM unsettled u
)
SELECT site_id, age // 5 AS age_weeks, count(*) AS num_marks,
    count(DISTINCT student_id) AS num_students, min(school_date) AS oldest_date
FROM aged
GROUP BY ALL
