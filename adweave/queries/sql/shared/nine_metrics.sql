struct_pack(
    request_num_total := count(*) FILTER (requestmode = 1 AND processnode BETWEEN 1 AND 3),
    request_num_valid := count(*) FILTER (requestmode = 1 AND processnode BETWEEN 2 AND 3),
    request_num_ad := count(*) FILTER (requestmode = 1 AND processnode = 3),
    ad_num_show := count(*) FILTER (requestmode = 2 AND iseffective = 1),
    ad_num_click := count(*) FILTER (requestmode = 3 AND iseffective = 1),
    bid_num_participate := count(*) FILTER (iseffective = 1 AND isbilling = 1 AND isbid = 1),
    bid_num_success := count(*) FILTER ($won),
    ad_cost := coalesce(sum(winprice / 1000) FILTER ($won AND isfinite(winprice)), 0),
    ad_payment := coalesce(sum(adpayment / 1000) FILTER ($won AND isfinite(adpayment)), 0)
)
