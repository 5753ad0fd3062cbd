SELECT
    coalesce(advertisersid, 0) AS advertisersid,
    app_name,
    count(*) AS n_billed,
    count(*) / sum(count(*)) OVER (PARTITION BY coalesce(advertisersid, 0)) AS billed_share,
    sum(if(isfinite(winprice), winprice / 1000, 0)) AS ad_cost,
    sum(if(isfinite(adpayment), adpayment / 1000, 0)) AS ad_payment
FROM $named_log
WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1
GROUP BY coalesce(advertisersid, 0), app_name
