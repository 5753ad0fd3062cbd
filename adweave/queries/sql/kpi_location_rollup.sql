SELECT
    *,
    bid_num_success / nullif(bid_num_participate, 0) AS win_rate,
    ad_num_click / nullif(ad_num_show, 0) AS click_rate
FROM (
    SELECT 'city' AS grain, * FROM $location_kpi_report
    UNION ALL
    SELECT 'province', coalesce(provincename, ''), '*', unnest($nine_metrics) FROM ad_log GROUP BY 2
    UNION ALL
    SELECT 'total', '*', '*', unnest($nine_metrics) FROM ad_log HAVING count(*) > 0
)
