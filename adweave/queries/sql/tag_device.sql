WITH
    codes AS $device_dict_load,
    wanted AS (
        SELECT
            user_id,
            unnest([coalesce(client, 0)::VARCHAR, coalesce(networkmannername, ''), coalesce(ispname, '')])
                AS value,
            unnest(['4', 'NETWORKOTHER', 'OPERATOROTHER']) AS fallback
        FROM $identified_log
    )
SELECT user_id, coalesce(listed.code, other.code) AS tag, count(*) AS weight
FROM wanted
LEFT JOIN codes listed ON listed.raw_value = value
LEFT JOIN codes other ON other.raw_value = fallback
WHERE tag IS NOT NULL
GROUP BY ALL
