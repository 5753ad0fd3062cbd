SELECT * FROM $tag_channel
UNION ALL
SELECT user_id, 'ADV' || advertisersid, sum(if(requestmode = 2, 1, 5))::BIGINT
FROM $identified_log
WHERE iseffective = 1 AND advertisersid > 0 AND requestmode IN (2, 3)
GROUP BY ALL
