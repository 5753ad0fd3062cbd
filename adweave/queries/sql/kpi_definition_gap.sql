WITH
    core AS (
        UNPIVOT (SELECT provincename, COLUMNS('_')::DOUBLE FROM $location_kpi_report)
        ON COLUMNS('_') INTO NAME metric VALUE value
    ),
    billed AS (
        UNPIVOT (SELECT provincename, COLUMNS('_')::DOUBLE FROM $location_kpi_billed_json)
        ON COLUMNS('_') INTO NAME metric VALUE value
    ),
    disputed AS (
        UNPIVOT (
            SELECT
                coalesce(provincename, '') AS provincename,
                count(*) FILTER (requestmode = 1 AND processnode > 3) AS request_num_total,
                request_num_total AS request_num_valid,
                0 AS request_num_ad,
                count(*) FILTER (unbilled AND requestmode = 2) AS ad_num_show,
                count(*) FILTER (unbilled AND requestmode = 3) AS ad_num_click,
                0 AS bid_num_participate,
                count(*) FILTER (billed_win AND adorderid <> 0 AND $won IS NOT TRUE) AS bid_num_success,
                count(*) FILTER (billed_win AND $won IS NOT TRUE) AS ad_cost,
                ad_cost AS ad_payment
            FROM (
                SELECT
                    *,
                    iseffective = 1 AND isbilling IS DISTINCT FROM 1 AS unbilled,
                    iseffective = 1 AND isbilling = 1 AND iswin = 1 AS billed_win
                FROM ad_log
            )
            GROUP BY 1
        )
        ON COLUMNS('_') INTO NAME metric VALUE n_disputed
    )
SELECT provincename, metric, core_value, billed_value, n_disputed
FROM (SELECT provincename, metric, sum(value) AS core_value FROM core GROUP BY ALL)
JOIN (SELECT provincename, metric, sum(value) AS billed_value FROM billed GROUP BY ALL)
    USING (provincename, metric)
JOIN disputed USING (provincename, metric)
