WITH compared AS (
    SELECT geohash, area_cache.areas AS cached_areas, latest.areas AS latest_areas
    FROM area_cache JOIN $geocode_area_extract AS latest USING (geohash)
    WHERE area_cache.areas != ''
    QUALIFY response_id = max(response_id) OVER (PARTITION BY geohash)
)
SELECT DISTINCT geohash, cached_areas, latest_areas, coalesce(n_rows, 0) AS n_rows
FROM (SELECT *, unnest(string_split(cached_areas || ',' || latest_areas, ',')) AS name FROM compared)
LEFT JOIN $geo_cell_counts USING (geohash)
WHERE regexp_matches(name, $visible)
    AND list_contains(string_split(cached_areas, ','), name)
        != list_contains(string_split(latest_areas, ','), name)
