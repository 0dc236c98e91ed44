WITH expected AS (
    SELECT state, sis_student_id, school_date, count(DISTINCT student_id) AS students
    FROM ${enrolments}
    GROUP BY ALL
), reported AS (
    SELECT state, sis_student_id, school_date, count(*) AS feed_rows,
        count(DISTINCT is_present) AS verdicts
    FROM ${feed_presence}
    GROUP BY ALL
)
SELECT state, sis_student_id, school_date,
    CASE
        WHEN feed_rows IS NULL THEN 'no_feed_row'
        WHEN students IS NULL THEN 'not_expected'
        WHEN students > 1 THEN 'shared_id'
        WHEN verdicts = 2 THEN 'conflict'
    END AS problem,
    coalesce(students, 0) AS num_students, coalesce(feed_rows, 0) AS num_feed_rows
FROM expected
FULL JOIN reported USING (state, sis_student_id, school_date)
WHERE sis_student_id IS NOT NULL AND problem IS NOT NULL
