WITH RECURSIVE spans AS (
    SELECT student_id, min(school_date) AS first_date, max(school_date) AS last_date
    FROM student_roster GROUP BY ALL
), events AS (
    SELECT DISTINCT state, sis_student_id, student_id, school_date, leaves
    FROM student_roster JOIN spans USING (student_id), (VALUES (false), (true)) kinds(leaves)
    WHERE state IN ('CA', 'WA') AND school_date = if(leaves, last_date, first_date)
), handovers AS (
    SELECT x.student_id AS a, y.student_id AS b
    FROM events x JOIN events y USING (state, sis_student_id)
    WHERE x.leaves AND NOT y.leaves AND 2 = (
        SELECT count(*) FROM events z
        WHERE z.state = x.state AND z.sis_student_id = x.sis_student_id
            AND (z.school_date, z.leaves) >= (x.school_date, true)
            AND (z.school_date, z.leaves) <= (y.school_date, false))
), successions AS MATERIALIZED (
    SELECT min(a) AS a, b FROM (SELECT a, min(b) AS b FROM handovers GROUP BY a) GROUP BY b
), linked AS MATERIALIZED (
    FROM ${student_identity_clusters} WHERE cluster_size > 1
), chained AS (
    SELECT student_id, student_id AS other_id FROM linked
    UNION
    SELECT student_id, if(a = other_id, b, a) FROM chained JOIN successions ON other_id IN (a, b)
), persons AS MATERIALIZED (
    SELECT student_id, min(other_id) AS person_id, cluster_id, count(*) AS num_ids,
        count(*) < cluster_size AS shares_state_id
    FROM linked JOIN chained USING (student_id)
    GROUP BY student_id, cluster_id, cluster_size
), merged AS (
    SELECT h.* REPLACE (person_id AS student_id)
    FROM attendance_history h JOIN persons p ON p.student_id = h.student_id
)
SELECT *
FROM (
    SELECT * RENAME (student_id AS person_id)
    FROM (WITH attendance_history AS (FROM merged) FROM ${chronic_absence})
)
JOIN (SELECT DISTINCT * EXCLUDE (student_id) FROM persons) USING (person_id)
