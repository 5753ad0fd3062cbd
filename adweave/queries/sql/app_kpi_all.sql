SELECT app_name, unnest($nine_metrics) FROM $named_log GROUP BY 1
