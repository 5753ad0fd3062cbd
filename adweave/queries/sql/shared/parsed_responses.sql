SELECT
    response_id,
    CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN coalesce(try_cast(regexp_extract(
            document ->> 'status',
            if(json_type(document, 'status') = 'VARCHAR', '^[+-]?\d+\z', '^-?\d+(\.0+)?\z')
        ) AS DOUBLE), 0) = 0 THEN 'failed'
        WHEN coalesce(len(json_keys(document, '$.regeocode')), 0) = 0 THEN 'empty'
        ELSE 'ok'
    END AS verdict,
    list_filter(
        json_extract(document, '$.regeocode.pois[*]'), lambda item: json_type(item) = 'OBJECT'
    ) AS points,
    list_filter(
        json_extract(document, '$.regeocode.addressComponent.businessAreas[*]'),
        lambda item: json_type(item) = 'OBJECT'
    ) AS area_items
FROM (SELECT response_id, try_cast(body AS JSON) AS document FROM geocode_responses)
