WITH positions AS $identified_log
SELECT geohash, n_rows, coalesce(n_users, 0) AS n_users
FROM (SELECT geohash, count(*) AS n_rows FROM $located_log GROUP BY geohash)
LEFT JOIN (SELECT geohash, count(DISTINCT user_id) AS n_users FROM $located GROUP BY geohash)
    USING (geohash)
