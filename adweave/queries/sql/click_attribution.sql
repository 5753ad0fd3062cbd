WITH
    events AS (
        SELECT
            person_id,
            adorderid,
            requestmode,
            requestdate,
            coalesce(adcreativeid, 0) AS adcreativeid,
            epoch($valid_time)::BIGINT AS moment
        FROM $person_log
        WHERE iseffective = 1 AND adorderid <> 0 AND moment IS NOT NULL
    ),
    clicks AS (SELECT * FROM events WHERE requestmode = 3),
    shows AS (SELECT * FROM events WHERE requestmode = 2)
SELECT DISTINCT ON (clicks.person_id, clicks.adorderid, clicks.requestdate)
    clicks.person_id,
    clicks.adorderid,
    clicks.requestdate AS click_time,
    shows.requestdate AS show_time,
    shows.adcreativeid,
    clicks.moment - shows.moment AS delay_seconds
FROM clicks LEFT JOIN shows
    ON shows.person_id = clicks.person_id
    AND shows.adorderid = clicks.adorderid
    AND clicks.moment - shows.moment BETWEEN 0 AND 86400
ORDER BY delay_seconds, shows.adcreativeid
