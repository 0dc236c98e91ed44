WITH RECURSIVE holders AS (
    SELECT DISTINCT student_id, state, sis_student_id FROM student_roster
), links AS (
    SELECT DISTINCT a.student_id AS member, b.student_id AS neighbour
    FROM holders a
    JOIN holders b USING (state, sis_student_id)
    WHERE state IN ('CA', 'WA') AND a.student_id != b.student_id
), reached AS (
    SELECT student_id, student_id AS member FROM holders WHERE student_id IS NOT NULL
    UNION
    SELECT student_id, neighbour FROM reached JOIN links USING (member)
)
SELECT student_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
