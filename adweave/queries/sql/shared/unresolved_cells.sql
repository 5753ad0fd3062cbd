SELECT geohash, x, y, count(*) AS n_rows
FROM $located_log JOIN $area_lookup USING (geohash)
WHERE origin = 'none'
GROUP BY ALL
