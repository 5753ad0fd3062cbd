WITH
    sites AS (
        WITH positions AS (
            SELECT *, split_part(location, ',', 1) AS "long", split_part(location, ',', 2) AS lat
            FROM $latest_mentions
            WHERE len(string_split(location, ',')) = 2
        )
        SELECT poi_id, poi_name, poi_type, degrees AS site FROM $located
    ),
    visits AS (SELECT degrees FROM $located_log),
    visitors AS (WITH positions AS $identified_log SELECT degrees, user_id FROM $located),
    nearest AS (
        SELECT *, 2 * 6371000 * asin(sqrt(
            pow(sin(radians(site[2] - degrees[2]) / 2), 2)
            + cos(radians(degrees[2])) * cos(radians(site[2]))
                * pow(sin(radians(site[1] - degrees[1]) / 2), 2)
        )) AS metres
        FROM (SELECT DISTINCT degrees FROM visits), sites
        WHERE metres <= 1000
        QUALIFY row_number() OVER (PARTITION BY degrees ORDER BY metres, poi_id) = 1
    )
SELECT poi_id, poi_name, poi_type, count(*) AS n_rows, coalesce(n, 0) AS n_users, avg(metres) AS mean_distance
FROM visits
JOIN nearest USING (degrees)
LEFT JOIN (
    SELECT poi_id, count(DISTINCT user_id) AS n FROM visitors JOIN nearest USING (degrees) GROUP BY poi_id
) USING (poi_id)
GROUP BY ALL
