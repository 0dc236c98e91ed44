WITH days AS (
    SELECT student_id, school_date, min(site_id) AS site_id
    FROM student_roster
    WHERE student_id IS NOT NULL AND school_date IS NOT NULL
    GROUP BY student_id, school_date
    HAVING count(DISTINCT site_id) = 1
), moves AS (
    SELECT student_id, school_date AS transfer_date,
        lag(site_id) OVER (PARTITION BY student_id ORDER BY school_date) AS from_site_id,
        site_id AS to_site_id
    FROM days
    QUALIFY from_site_id != to_site_id
)
SELECT *,
    (
        SELECT round(100.0 * count(*) FILTER (is_present) / nullif(count(*), 0), 1)::DOUBLE
        FROM attendance_history h
        WHERE h.student_id = m.student_id AND h.site_id = from_site_id
            AND transfer_date - h.school_date BETWEEN 1 AND 28
    ) AS pct_present_before,
    (
        SELECT round(100.0 * count(*) FILTER (is_present) / nullif(count(*), 0), 1)::DOUBLE
        FROM attendance_history h
        WHERE h.student_id = m.student_id AND h.site_id = to_site_id
            AND h.school_date - transfer_date BETWEEN 0 AND 27
    ) AS pct_present_after
FROM moves m
