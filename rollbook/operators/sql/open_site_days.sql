-- The dates on which each site is open.
SELECT DISTINCT site_id, calendar_date AS school_date
FROM school_calendar
WHERE is_school_day AND site_id IS NOT NULL AND calendar_date IS NOT NULL
