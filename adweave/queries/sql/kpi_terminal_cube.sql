SELECT
    rolled_up::INTEGER AS rolled_up,
    if(rolled_up & 8 > 0, '*', $os) AS os,
    if(rolled_up & 4 > 0, '*', $device_type) AS device_type,
    if(rolled_up & 2 > 0, '*', coalesce(networkmannername, '')) AS networkmannername,
    if(rolled_up & 1 > 0, '*', coalesce(ispname, '')) AS ispname,
    unnest($nine_metrics)
FROM (SELECT *, unnest(range(16)) AS rolled_up FROM ad_log)
GROUP BY 1, 2, 3, 4, 5
