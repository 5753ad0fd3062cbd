SELECT user_id, tag, count(*) AS weight
FROM (SELECT user_id, unnest(['ZP' || provincename, 'ZC' || cityname]) AS tag FROM $identified_log)
WHERE regexp_matches(substr(tag, 3), $visible)
GROUP BY ALL
