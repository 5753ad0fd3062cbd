SELECT
    geohash,
    coalesce(cached, fetched) AS areas,
    CASE WHEN cached IS NOT NULL THEN 'cache' WHEN fetched IS NOT NULL THEN 'response' ELSE 'none' END
        AS origin
FROM (SELECT DISTINCT geohash FROM $located_log)
LEFT JOIN (SELECT geohash, nullif(areas, '') AS cached FROM area_cache) USING (geohash)
LEFT JOIN (
    SELECT geohash, arg_min(areas, response_id) AS fetched FROM $geocode_area_extract GROUP BY geohash
) USING (geohash)
