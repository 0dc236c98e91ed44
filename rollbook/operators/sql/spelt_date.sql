-- The date that _calendardate of the enclosing query spells, or null.
SELECT CASE WHEN year(day) >= 1 THEN day::DATE END
FROM (
    SELECT CASE
        WHEN regexp_full_match(spelling, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
            THEN try_strptime(left(spelling, 10), '%Y-%m-%d')
        WHEN regexp_full_match(spelling, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(spelling, '%m/%d/%Y')
        WHEN regexp_full_match(spelling, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
            THEN try_strptime(spelling, '%d-%b-%Y')
    END AS day
    FROM (SELECT trim(_calendardate, ' ') AS spelling)
)
