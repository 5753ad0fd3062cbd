SELECT response_id, geohash, array_to_string(names, ',') AS areas
FROM (
    SELECT
        response_id,
        list_filter(list_transform(area_items, lambda item: item ->> 'name'), lambda name: name <> '')
            AS names
    FROM $parsed_responses
    WHERE verdict = 'ok'
)
JOIN $located_responses USING (response_id)
WHERE len(names) > 0
