WITH positions AS $identified_log
SELECT user_id, tag, count(*) AS weight
FROM (
    SELECT user_id, unnest(string_split(areas, ',')) AS tag
    FROM $located JOIN $area_lookup USING (geohash)
)
WHERE regexp_matches(tag, $visible)
GROUP BY ALL
