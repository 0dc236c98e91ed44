-- Roster rows of the loaded states, once per calendar row that opens their site.
SELECT r.*,
    CASE r.school_type
        WHEN 'middle_school' THEN c.is_ms_expeditions ELSE c.is_hs_expeditions
    END AS is_expeditions
FROM student_roster r
JOIN school_calendar c ON c.site_id = r.site_id AND c.calendar_date = r.school_date
WHERE c.is_school_day AND r.state IN ('CA', 'WA')
