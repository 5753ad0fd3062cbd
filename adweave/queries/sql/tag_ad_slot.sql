SELECT user_id, tag, count(*) AS weight
FROM (
    SELECT user_id, unnest([
        CASE WHEN adspacetype > 0 THEN printf('LC%02d', adspacetype) END,
        CASE WHEN regexp_matches(adspacetypename, $visible) THEN 'LN' || adspacetypename END
    ]) AS tag
    FROM $identified_log
)
WHERE tag IS NOT NULL
GROUP BY ALL
