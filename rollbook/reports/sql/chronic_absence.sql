SELECT student_id, academic_year, arg_max(site_id, school_date) AS site_id, count(*) AS num_days,
    count(*) FILTER (NOT is_present) AS num_absent,
    count(*) FILTER (is_present IS NULL) AS num_unknown,
    round(100.0 * num_absent / nullif(num_days, 0), 1)::DOUBLE AS pct_absent,
    10 * num_absent >= num_days AS is_chronic
FROM ${student_days}
GROUP BY student_id, academic_year
