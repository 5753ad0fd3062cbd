SELECT
    geohash,
    (x + 0.5::DOUBLE) * 360 / 1048576 - 180 AS center_long,
    (y + 0.5::DOUBLE) * 180 / 1048576 - 90 AS center_lat,
    n_rows,
    coalesce(n_attempts, 0) AS n_attempts
FROM $unresolved_cells
LEFT JOIN (SELECT geohash, count(*) AS n_attempts FROM $located_responses GROUP BY geohash)
    USING (geohash)
