SELECT src, dst, count(*) AS n_rows
FROM (SELECT user_id AS src, unnest(identifiers[2:]) AS dst FROM $identified_log)
GROUP BY ALL
