WITH numbered AS (
    SELECT *, max(school_date) OVER (PARTITION BY student_id) AS final_date,
        row_number() OVER (PARTITION BY student_id ORDER BY school_date)
            - row_number() OVER (PARTITION BY student_id, is_present ORDER BY school_date) AS island
    FROM ${student_days}
)
SELECT student_id, min(school_date) AS first_date, max(school_date) AS last_date,
    count(*) AS num_days, max(school_date) = final_date AS is_ongoing
FROM numbered
WHERE NOT is_present
GROUP BY student_id, final_date, academic_year, island
HAVING count(*) >= 3
