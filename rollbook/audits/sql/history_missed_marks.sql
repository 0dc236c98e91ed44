WITH delivered AS (
    SELECT *, coalesce(as_of > loaded_as_of, false) AS is_late,
        concat(is_present, '/', is_tardy, '/', is_excused, '/', is_unreconciled_absence) AS said,
        row_number() OVER (
            PARTITION BY student_id, school_date, site_id, period_order
            ORDER BY as_of NULLS FIRST, is_present NULLS FIRST, is_tardy NULLS FIRST,
                is_excused NULLS FIRST, is_unreconciled_absence NULLS FIRST
        ) AS standing
    FROM period_attendance
    JOIN (
        SELECT site_id, school_date, max(as_of) AS loaded_as_of FROM attendance_history GROUP BY ALL
    ) USING (site_id, school_date)
    WHERE student_id IS NOT NULL AND period_order IS NOT NULL
), marks AS (
    SELECT site_id, school_date, loaded_as_of, student_id, period_order, max(as_of) AS arrival,
        arg_max(said, standing) FILTER (NOT is_late) AS said_then,
        arg_max(said, standing) AS said_now,
        count(DISTINCT concat(is_tardy)) > count(DISTINCT concat(is_tardy)) FILTER (NOT is_late)
            AS has_new_flag
    FROM delivered
    GROUP BY ALL
), site_days AS (
    SELECT site_id, school_date, loaded_as_of, max(arrival) AS last_arrival, count(*) AS num_marks,
        count(*) FILTER (said_then IS NULL) AS num_new,
        count(*) FILTER (said_then != said_now) AS num_corrected,
        count(*) FILTER (said_then = said_now AND arrival > loaded_as_of) AS num_redelivered,
        count(*) FILTER (period_order = 1 AND has_new_flag) AS num_tardy_changes,
        round(100.0 * (num_new + num_corrected) / num_marks, 1)::DOUBLE AS pct_changed
    FROM marks
    GROUP BY site_id, school_date, loaded_as_of
)
SELECT *, row_number() OVER (
    ORDER BY pct_changed DESC, num_tardy_changes DESC, site_id, school_date
) AS rerun_rank
FROM site_days
WHERE num_new + num_corrected + num_tardy_changes > 0
