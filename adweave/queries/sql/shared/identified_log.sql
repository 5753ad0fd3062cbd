SELECT *, identifiers[1] AS user_id
FROM (
    SELECT *, list_filter(
        [
            'IM: ' || imei, 'MC: ' || mac, 'OD: ' || openudid, 'AD: ' || androidid, 'ID: ' || idfa,
            'IMM: ' || imeimd5, 'MCM: ' || macmd5, 'ODM: ' || openudidmd5, 'ADM: ' || androididmd5,
            'IDM: ' || idfamd5, 'IMS: ' || imeisha1, 'MCS: ' || macsha1, 'ODS: ' || openudidsha1,
            'ADS: ' || androididsha1, 'IDS: ' || idfasha1
        ],
        lambda id: regexp_matches(substr(id, strpos(id, ':') + 1), $visible)
    ) AS identifiers
    FROM ad_log
)
WHERE len(identifiers) > 0
