WITH expected AS (
    SELECT school_date, site_id, count(DISTINCT student_id) AS students
    FROM ${enrolments}
    WHERE isodow(school_date) <= 5 AND student_id IS NOT NULL
    GROUP BY ALL
), stored AS (
    SELECT school_date, site_id, count(*) AS students, sum(copies) AS total, min(copies) AS fewest
    FROM (
        SELECT school_date, site_id, student_id, count(*) AS copies
        FROM attendance_history
        WHERE student_id IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT school_date, site_id,
    coalesce(expected.students, 0) AS num_expected, coalesce(stored.students, 0) AS num_stored,
    coalesce(total, 0)::BIGINT AS num_rows,
    CASE
        WHEN num_stored = 0 THEN 'missing'
        WHEN num_expected = 0 THEN 'unexpected'
        WHEN fewest >= 2 THEN 'doubled'
        WHEN num_stored != num_expected THEN 'count_differs'
        ELSE 'ok'
    END AS status
FROM expected
FULL JOIN stored USING (school_date, site_id)
WHERE school_date < DATE '2022-02-09'
