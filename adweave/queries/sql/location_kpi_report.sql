SELECT
    coalesce(provincename, '') AS provincename,
    coalesce(cityname, '') AS cityname,
    unnest($nine_metrics)
FROM ad_log
GROUP BY 1, 2
