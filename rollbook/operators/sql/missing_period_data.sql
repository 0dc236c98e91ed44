SELECT site_id, school_date, count(DISTINCT student_id) AS num_enrolled
FROM (${open_site_days} EXCEPT SELECT site_id, school_date FROM period_attendance)
LEFT JOIN student_roster USING (site_id, school_date)
WHERE school_date <= DATE '2022-03-11'
GROUP BY ALL
