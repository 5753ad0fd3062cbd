SELECT
    file_name,
    count(*) AS n_lines,
    count(*) FILTER (n_fields >= 85) AS n_accepted,
    count(*) FILTER (n_fields < 85) AS n_rejected,
    count(*) FILTER (n_fields > 85) AS n_surplus,
    count(*) FILTER (n_fields >= 85 AND $valid_time IS NULL) AS n_bad_time,
    count(*) - count(DISTINCT line) AS n_repeated
FROM (SELECT *, fields[12] AS requestdate FROM $split_lines)
GROUP BY file_name
