SELECT coalesce(networkmannername, '') AS networkmannername, unnest($nine_metrics)
FROM ad_log
GROUP BY 1
