SELECT *
FROM attendance_history
LEFT JOIN ${period_counts_daily} USING (student_id, school_date)
LEFT JOIN (SELECT * EXCLUDE (num_days) FROM ${day_rates_ytd}) USING (student_id, school_date)
LEFT JOIN (SELECT * EXCLUDE (num_days) FROM ${day_rates_trailing}) USING (student_id, school_date)
LEFT JOIN (SELECT * EXCLUDE (num_periods) FROM ${period_rates_ytd}) USING (student_id, school_date)
LEFT JOIN (SELECT * EXCLUDE (num_periods) FROM ${period_rates_trailing})
    USING (student_id, school_date)
