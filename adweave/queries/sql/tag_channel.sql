SELECT user_id, 'CN' || channelid AS tag, count(*) AS weight
FROM $identified_log
WHERE regexp_matches(channelid, $visible)
GROUP BY ALL
