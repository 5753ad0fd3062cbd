SELECT $device_type AS device_type, unnest($nine_metrics) FROM ad_log GROUP BY 1
