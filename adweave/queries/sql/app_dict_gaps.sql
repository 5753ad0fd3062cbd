SELECT
    appid,
    sum(n)::BIGINT AS n_rows,
    count(name) AS n_names,
    first(name ORDER BY n DESC, name) FILTER (name IS NOT NULL) AS proposed_name
FROM (
    SELECT appid, CASE WHEN regexp_matches(appname, $visible) THEN appname END AS name, count(*) AS n
    FROM ad_log ANTI JOIN $app_dict_load USING (appid)
    WHERE regexp_matches(appid, $visible)
    GROUP BY ALL
)
GROUP BY appid
