-- The rows of each mark that have its greatest as_of.
SELECT *
FROM period_attendance
WHERE student_id IS NOT NULL AND school_date IS NOT NULL
    AND site_id IS NOT NULL AND period_order IS NOT NULL
QUALIFY rank() OVER (
    PARTITION BY student_id, school_date, site_id, period_order ORDER BY as_of DESC NULLS LAST
) = 1
