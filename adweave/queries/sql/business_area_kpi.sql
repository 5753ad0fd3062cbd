SELECT business_area, unnest($nine_metrics)
FROM (
    SELECT *, unnest(list_distinct(string_split(areas, ','))) AS business_area
    FROM $located_log JOIN $area_lookup USING (geohash)
)
WHERE regexp_matches(business_area, $visible)
GROUP BY 1
