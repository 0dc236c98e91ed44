WITH keys (table_name, whole_key, copies, variants) AS (
    SELECT 'school_calendar', site_id || '/' || calendar_date,
        count(*), count(DISTINCT t)
    FROM school_calendar t GROUP BY 2
    UNION ALL
    SELECT 'student_roster', student_id || '/' || school_date,
        count(*), count(DISTINCT t)
    FROM student_roster t GROUP BY 2
    UNION ALL
    SELECT 'period_attendance',
        student_id || '/' || school_date || '/' || site_id || '/' || period_order,
        count(*), count(DISTINCT t)
    FROM period_attendance t GROUP BY 2
    UNION ALL
    SELECT 'sis_feed_ca', _studentid || '/' || _calendardate,
        count(*), count(DISTINCT t)
    FROM sis_feed_ca t GROUP BY 2
    UNION ALL
    SELECT 'sis_feed_wa', _studentid || '/' || _calendardate,
        count(*), count(DISTINCT t)
    FROM sis_feed_wa t GROUP BY 2
    UNION ALL
    SELECT 'attendance_history', student_id || '/' || site_id || '/' || school_date,
        count(*), count(DISTINCT t)
    FROM attendance_history t GROUP BY 2
), audited (table_name) AS (
    VALUES ('school_calendar'), ('student_roster'), ('period_attendance'),
        ('sis_feed_ca'), ('sis_feed_wa'), ('attendance_history')
)
SELECT table_name,
    coalesce(sum(copies), 0)::BIGINT AS num_rows,
    coalesce(sum(copies) FILTER (whole_key IS NULL), 0)::BIGINT AS num_null_key_rows,
    count(whole_key) AS num_keys,
    coalesce(sum(copies - variants) FILTER (whole_key IS NOT NULL), 0)::BIGINT AS num_repeated_rows,
    count(whole_key) FILTER (variants > 1) AS num_conflicting_keys
FROM audited
LEFT JOIN keys USING (table_name)
GROUP BY ALL
