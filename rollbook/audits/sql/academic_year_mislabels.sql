SELECT table_name, year(school_date + INTERVAL 6 MONTH) AS expected_year,
    academic_year AS stored_year, count(*) AS num_rows, count(DISTINCT student_id) AS num_students,
    min(school_date) AS first_date, max(school_date) AS last_date
FROM (
    SELECT 'student_roster' AS table_name, * FROM student_roster
    UNION ALL BY NAME
    SELECT 'period_attendance' AS table_name, * FROM period_attendance
    UNION ALL BY NAME
    SELECT 'attendance_history' AS table_name, * FROM attendance_history
)
WHERE school_date IS NOT NULL AND academic_year IS DISTINCT FROM expected_year
GROUP BY ALL
