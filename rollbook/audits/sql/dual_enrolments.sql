WITH listed AS (SELECT DISTINCT student_id, school_date, site_id, state FROM student_roster)
SELECT student_id, a.site_id AS site_a, b.site_id AS site_b,
    count(DISTINCT school_date) AS num_days,
    min(school_date) AS first_date, max(school_date) AS last_date,
    bool_or(a.state = 'CA' AND b.state = 'WA' OR a.state = 'WA' AND b.state = 'CA') IS TRUE
        AS is_cross_state
FROM listed a
JOIN listed b USING (student_id, school_date)
WHERE a.site_id < b.site_id
GROUP BY ALL
