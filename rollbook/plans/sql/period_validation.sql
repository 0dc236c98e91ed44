WITH checked AS (
    SELECT p.*,
        CASE
            WHEN student_id IS NULL OR school_date IS NULL
                OR site_id IS NULL OR period_order IS NULL THEN 'null_key'
            WHEN NOT EXISTS (
                FROM school_calendar c
                WHERE c.is_school_day AND c.site_id = p.site_id AND c.calendar_date = p.school_date
            ) THEN 'closed_day'
            WHEN NOT EXISTS (
                FROM student_roster r
                WHERE r.student_id = p.student_id AND r.site_id = p.site_id
                    AND r.school_date = p.school_date
            ) THEN 'not_enrolled'
            WHEN academic_year IS DISTINCT FROM year(school_date + INTERVAL 6 MONTH)
                THEN 'wrong_year'
            WHEN as_of < school_date THEN 'loaded_early'
            WHEN is_present IS NULL THEN 'no_mark'
            WHEN NOT is_present AND is_tardy THEN 'tardy_while_absent'
        END AS reason
    FROM period_attendance p
)
SELECT * FROM checked WHERE reason IS NOT NULL
