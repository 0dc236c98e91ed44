WITH open_days AS (
    SELECT *, lag(school_date) OVER (
        PARTITION BY site_id, year(school_date + INTERVAL 6 MONTH) ORDER BY school_date
    ) AS open_before
    FROM ${open_site_days}
), days AS (
    SELECT *, (
        open_before = lag(school_date) OVER (PARTITION BY student_id, site_id ORDER BY school_date)
    ) IS NOT TRUE AS starts_spell
    FROM (SELECT DISTINCT student_id, site_id, school_date FROM student_roster)
    JOIN open_days USING (site_id, school_date)
    WHERE student_id IS NOT NULL
), grouped AS (
    SELECT *, max(school_date) FILTER (starts_spell)
        OVER (PARTITION BY student_id, site_id ORDER BY school_date) AS first_date
    FROM days
)
SELECT student_id, site_id, first_date, max(school_date) AS last_date, count(*) AS num_school_days
FROM grouped
GROUP BY ALL
