SELECT
    strftime($valid_time, '%Y-%m-%d %H:00:00') AS hour_start,
    coalesce(provincename, '') AS provincename,
    unnest($nine_metrics)
FROM ad_log
WHERE hour_start IS NOT NULL
GROUP BY 1, 2
