WITH split AS (
    SELECT *,
        [regexp_replace(trim(part, ' '), '(?s)^"(.*)"$', '\1')
            FOR part IN string_split(line_text, ',')] AS fields
    FROM sis_export_lines
), dated AS (
    SELECT *, ${spelt_date} AS day FROM (SELECT *, fields[2] AS _calendardate FROM split)
), judged AS (
    SELECT *,
        CASE
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN fields[1] = '_studentid' THEN 'header'
            WHEN len(fields) != 4 THEN 'field_count'
            WHEN NOT regexp_full_match(fields[1], '[0-9]{1,18}') THEN 'bad_id'
            WHEN day IS NULL THEN 'bad_date'
            WHEN NOT regexp_full_match(fields[3], '(-?[0-9]+(\.[0-9]+)?)?') THEN 'bad_measure'
            WHEN NOT regexp_full_match(fields[4], '(-?[0-9]+(\.[0-9]+)?)?') THEN 'bad_measure'
            ELSE 'ok'
        END AS status
    FROM dated
)
SELECT line_id, state, status,
    CASE status WHEN 'ok' THEN try_cast(fields[1] AS BIGINT) END AS sis_student_id,
    CASE status WHEN 'ok' THEN day END AS school_date,
    CASE status WHEN 'ok' THEN try_cast(fields[3] AS DOUBLE) END AS pct_attended,
    CASE status WHEN 'ok' THEN try_cast(fields[4] AS DOUBLE) END AS share_attended
FROM judged
