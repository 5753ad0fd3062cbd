SELECT user_id, strftime(start, '%Y-%m-%d %H:%M:%S') AS window_start, count(DISTINCT sessionid) AS n_clicks
FROM (
    SELECT user_id, sessionid, unnest([half_minute, half_minute - INTERVAL 30 SECOND]) AS start
    FROM (SELECT *, time_bucket(INTERVAL 30 SECOND, $valid_time) AS half_minute FROM $identified_log)
    WHERE requestmode = 3 AND regexp_matches(sessionid, $visible) AND half_minute IS NOT NULL
)
GROUP BY ALL
HAVING n_clicks >= 5
