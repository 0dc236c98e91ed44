WITH marks AS ${mark_verdicts},
cuts AS (
    SELECT student_id, school_date, site_id,
        count(DISTINCT missed.period_order) AS num_cut, min(missed.period_order) AS first_cut_period
    FROM marks missed
    JOIN marks came USING (student_id, school_date, site_id)
    WHERE missed.is_unexcused AND came.is_attended AND came.period_order < missed.period_order
    GROUP BY ALL
)
SELECT cuts.*, bool_or(is_attended AND period_order > first_cut_period) AS came_back
FROM cuts
JOIN marks USING (student_id, school_date, site_id)
GROUP BY ALL
