SELECT *
FROM ${daily_attendance_load}
WHERE site_id != 1
QUALIFY school_date = max(school_date) OVER (PARTITION BY site_id)
