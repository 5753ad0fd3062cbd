SELECT user_id, 'K' || word AS tag, count(*) AS weight
FROM (SELECT user_id, unnest(string_split(keywords, '|')) AS word FROM $identified_log)
ANTI JOIN stop_words USING (word)
WHERE length(word) BETWEEN 3 AND 8
GROUP BY ALL
