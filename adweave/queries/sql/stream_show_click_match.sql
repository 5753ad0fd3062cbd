WITH events AS (
    SELECT DISTINCT sessionid, requestmode, requestdate, epoch($valid_time)::BIGINT AS moment
    FROM ad_log
    WHERE iseffective = 1 AND regexp_matches(sessionid, $visible) AND moment IS NOT NULL
)
SELECT
    shows.sessionid,
    shows.requestdate AS show_time,
    min(clicks.requestdate) AS click_time,
    min(clicks.moment - shows.moment) AS delay_seconds
FROM events shows LEFT JOIN (SELECT * FROM events WHERE requestmode = 3) clicks
    ON clicks.sessionid = shows.sessionid AND clicks.moment - shows.moment BETWEEN 0 AND 3600
WHERE shows.requestmode = 2
GROUP BY ALL
