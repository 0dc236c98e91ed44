-- Under the proposed rule, a record counts for California exactly if it would for Washington.
WITH restated AS (
    SELECT * REPLACE ((_attendancevalue >= 0.5)::INTEGER::DOUBLE AS _pctdayposattpct)
    FROM sis_feed_ca
), trial_days AS (
    SELECT student_id, school_date, bool_or(is_present) AS is_present,
        max(pct_days_present_ytd) AS rate
    FROM (WITH sis_feed_ca AS (FROM restated) FROM ${history_full_rebuild})
    WHERE student_id IS NOT NULL
    GROUP BY ALL
), current_days AS (
    SELECT student_id, school_date, bool_or(is_present) AS was_present
    FROM ${all_day_facts}
    GROUP BY ALL
)
SELECT student_id, year(school_date + INTERVAL 6 MONTH) AS academic_year, count(*) AS num_days,
    count(*) FILTER (was_present) AS num_present_current,
    count(*) FILTER (is_present) AS num_present_proposed,
    arg_max(rate, school_date) AS pct_days_present_ytd
FROM trial_days
LEFT JOIN current_days USING (student_id, school_date)
GROUP BY ALL
