SELECT
    value[1] AS poi_id,
    last(value[2] ORDER BY response_id, position) AS poi_name,
    last(value[3] ORDER BY response_id, position) AS poi_type,
    last(value[4] ORDER BY response_id, position) AS business_area,
    count(DISTINCT response_id) AS n_responses,
    last(value[5] ORDER BY response_id, position) AS location
FROM (
    SELECT response_id, position, list_transform(
        json_extract(point, ['id', 'name', 'type', 'businessarea', 'location']),
        lambda field: CASE WHEN json_type(field) = 'VARCHAR' THEN nullif(nullif(field ->> '$', ''), '[]') END
    ) AS value
    FROM (
        SELECT response_id, unnest(points) AS point, generate_subscripts(points, 1) AS position
        FROM $parsed_responses
        WHERE verdict = 'ok'
    )
)
WHERE poi_id IS NOT NULL
GROUP BY poi_id
