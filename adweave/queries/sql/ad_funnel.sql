SELECT
    adplatformproviderid,
    count(*) AS n_chances,
    count(*) FILTER (requests > 0) AS n_requested,
    count(*) FILTER (least(requests, wins) > 0) AS n_won,
    count(*) FILTER (least(requests, wins, shows) > 0) AS n_shown,
    count(*) FILTER (least(requests, wins, shows, clicks) > 0) AS n_clicked,
    count(*) FILTER (clicks > 0 AND shows = 0) AS n_click_without_show
FROM (
    SELECT
        min(coalesce(adplatformproviderid, 0)) AS adplatformproviderid,
        count(*) FILTER (requestmode = 1) AS requests,
        count(*) FILTER ($won) AS wins,
        count(*) FILTER (requestmode = 2 AND iseffective = 1) AS shows,
        count(*) FILTER (requestmode = 3 AND iseffective = 1) AS clicks
    FROM ad_log
    WHERE regexp_matches(sessionid, $visible)
    GROUP BY sessionid
)
GROUP BY 1
