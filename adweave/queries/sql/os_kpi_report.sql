SELECT $os AS os, unnest($nine_metrics) FROM ad_log GROUP BY 1
