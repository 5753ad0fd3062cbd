SELECT poi_type, count(*) AS n
FROM (
    SELECT unnest(string_split(point ->> 'type', ';')) AS poi_type
    FROM (SELECT unnest(points) AS point FROM $parsed_responses WHERE verdict = 'ok')
)
WHERE poi_type <> ''
GROUP BY poi_type
