SELECT
    column_name,
    lower(regexp_replace(raw_value, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS clean_label,
    sum(n_rows)::BIGINT AS n_rows,
    count(*) AS n_spellings,
    arg_min(raw_value, value_rank) AS top_spelling
FROM {category_counts}
WHERE column_name <> 'holiday' AND clean_label <> ''
GROUP BY ALL
