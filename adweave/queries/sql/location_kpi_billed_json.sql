SELECT
    coalesce(provincename, '') AS provincename,
    coalesce(cityname, '') AS cityname,
    count(*) FILTER (requestmode = 1 AND processnode >= 1) AS request_num_total,
    count(*) FILTER (requestmode = 1 AND processnode >= 2) AS request_num_valid,
    count(*) FILTER (requestmode = 1 AND processnode = 3) AS request_num_ad,
    count(*) FILTER (billed AND isbid = 1) AS bid_num_participate,
    count(*) FILTER (billed AND iswin = 1 AND adorderid <> 0) AS bid_num_success,
    count(*) FILTER (billed AND requestmode = 2) AS ad_num_show,
    count(*) FILTER (billed AND requestmode = 3) AS ad_num_click,
    coalesce(sum(winprice) FILTER (billed AND iswin = 1 AND isfinite(winprice)), 0) / 1000 AS ad_cost,
    coalesce(sum(adpayment) FILTER (billed AND iswin = 1 AND isfinite(adpayment)), 0) / 1000
        AS ad_payment
FROM (SELECT *, iseffective = 1 AND isbilling = 1 AS billed FROM ad_log)
GROUP BY 1, 2
