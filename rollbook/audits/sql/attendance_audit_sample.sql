SELECT site_id, school_date, student_id,
    row_number() OVER (
        stratum ORDER BY sha256('2022:' || site_id || ':' || school_date || ':' || student_id)
    ) AS draw_order,
    count(*) OVER stratum AS stratum_size,
    stratum_size / least(stratum_size, 30) AS weight
FROM (
    SELECT DISTINCT site_id, school_date, student_id
    FROM attendance_history
    WHERE is_present AND student_id IS NOT NULL
)
WINDOW stratum AS (PARTITION BY site_id, date_trunc('month', school_date))
QUALIFY draw_order <= 30
