WITH
    timed AS (SELECT *, $valid_time AS moment FROM $identified_log WHERE moment IS NOT NULL),
    gaps AS (
        SELECT *, epoch(moment) - epoch(lag(moment) OVER (PARTITION BY user_id ORDER BY moment)) AS gap
        FROM timed
    ),
    numbered AS (
        SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY moment) AS visit
        FROM gaps
    )
SELECT
    user_id,
    min(requestdate) AS visit_start,
    max(requestdate) AS visit_end,
    count(*) AS n_rows,
    count(*) FILTER (requestmode = 3 AND iseffective = 1) AS n_clicks,
    count(DISTINCT coalesce(appid, '')) AS n_apps
FROM numbered
GROUP BY user_id, visit
