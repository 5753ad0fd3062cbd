SELECT
    *,
    string_split(line, ',') AS fields,
    CASE WHEN regexp_full_match(line, ',+') THEN length(line) ELSE len(fields) END AS n_fields
FROM ad_log_lines
