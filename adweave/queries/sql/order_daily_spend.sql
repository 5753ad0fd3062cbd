SELECT
    advertisersid,
    adorderid,
    log_day,
    bid_num_success AS n_wins,
    ad_cost,
    ad_payment,
    sum(ad_payment) OVER (PARTITION BY advertisersid, adorderid ORDER BY log_day) AS payment_to_date
FROM (
    SELECT
        coalesce(advertisersid, 0) AS advertisersid,
        adorderid,
        left(requestdate, 10) AS log_day,
        unnest($nine_metrics)
    FROM ad_log
    WHERE $won AND $valid_time IS NOT NULL
    GROUP BY 1, 2, 3
)
