SELECT
    coalesce(adplatformproviderid, 0) AS adplatformproviderid,
    count(*) AS n_rows,
    count(*) FILTER (regexp_matches(plain, $visible)) AS n_plain,
    count(*) FILTER (regexp_matches(md5, $visible)) AS n_md5,
    count(*) FILTER (regexp_matches(sha1, $visible)) AS n_sha1,
    count(*) FILTER (NOT regexp_matches(plain || md5 || sha1, $visible)) AS n_without
FROM (
    SELECT
        adplatformproviderid,
        concat(imei, mac, openudid, androidid, idfa) AS plain,
        concat(imeimd5, macmd5, openudidmd5, androididmd5, idfamd5) AS md5,
        concat(imeisha1, macsha1, openudidsha1, androididsha1, idfasha1) AS sha1
    FROM ad_log
)
GROUP BY 1
