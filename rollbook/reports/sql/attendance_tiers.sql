SELECT site_id, academic_year, count(*) AS num_students,
    count(*) FILTER (twentieths = 0) AS num_satisfactory,
    count(*) FILTER (twentieths = 1) AS num_at_risk,
    count(*) FILTER (twentieths IN (2, 3)) AS num_chronic,
    count(*) FILTER (twentieths >= 4) AS num_severe,
    round(100.0 * (num_chronic + num_severe) / num_students, 1)::DOUBLE AS pct_chronic_or_severe
FROM (SELECT *, 20 * num_absent // num_days AS twentieths FROM ${chronic_absence})
GROUP BY site_id, academic_year
