-- Every delivered line with its fields, and its fault or 'skipped' or 'accepted' as verdict.
WITH cut AS (
    SELECT
        *,
        [
            if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS texts
    FROM feed_lines
), marked AS (
    SELECT *, [CASE WHEN field NOT IN ('', 'None', 'NA', 'NaN') THEN field END FOR field IN texts] AS fields FROM cut
)
SELECT
    *,
    CASE
        WHEN raw_line IS NULL OR trim(raw_line, ' ') = '' OR fields[8] = 'date_time' THEN 'skipped'
        WHEN len(fields) <> 9 THEN 'field_count'
        WHEN (strftime(try_cast(fields[8] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = fields[8]) IS NOT TRUE THEN 'bad_time'
        WHEN list_bool_or([
            NOT regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR isinf(try_cast(field AS DOUBLE))
            FOR field IN fields[2:4]
        ])
            OR NOT regexp_full_match(fields[5], '[+-]?\d+')
            OR NOT regexp_full_match(fields[9], '[+-]?\d+')
            OR (fields[5] IS NOT NULL AND try_cast(fields[5] AS INT) IS NULL)
            OR (fields[9] IS NOT NULL AND try_cast(fields[9] AS BIGINT) IS NULL)
            THEN 'bad_number'
        ELSE 'accepted'
    END AS verdict
FROM marked
