SELECT
    geohash,
    coalesce(put.areas, old.areas) AS areas,
    CASE WHEN put.areas IS NULL THEN 'kept' WHEN old.areas IS NULL THEN 'inserted' ELSE 'updated' END
        AS merge_action
FROM area_cache old FULL JOIN (SELECT * FROM $area_lookup WHERE origin = 'response') put USING (geohash)
