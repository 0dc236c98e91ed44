SELECT * EXCLUDE (state) FROM ${all_day_facts} WHERE school_date = DATE '2022-02-09'
UNION ALL
SELECT * FROM attendance_history WHERE school_date < DATE '2022-02-09' AND academic_year = 2022
