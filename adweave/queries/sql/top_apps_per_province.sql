SELECT
    provincename,
    row_number() OVER (PARTITION BY provincename ORDER BY ad_num_show DESC, app_name)::INTEGER
        AS app_rank,
    app_name,
    ad_num_show,
    ad_num_show / sum(ad_num_show) OVER (PARTITION BY provincename) AS show_share
FROM (
    SELECT coalesce(provincename, '') AS provincename, app_name, count(*) AS ad_num_show
    FROM $named_log
    WHERE requestmode = 2 AND iseffective = 1 AND app_name <> ''
    GROUP BY 1, 2
)
QUALIFY app_rank <= 10
