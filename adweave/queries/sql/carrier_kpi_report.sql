SELECT coalesce(ispname, '') AS ispname, unnest($nine_metrics) FROM ad_log GROUP BY 1
