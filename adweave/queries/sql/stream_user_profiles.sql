-- The day rides along behind every identifier, so that each user's days are tagged apart.
WITH
    dated AS (SELECT *, rpad($log_day, 10, ' ') AS day FROM ad_log),
    marked AS (
        SELECT COLUMNS('^(imei|mac|idfa|openudid|androidid)(md5|sha1)?$') || if(
            regexp_matches(COLUMNS('^(imei|mac|idfa|openudid|androidid)(md5|sha1)?$'), $visible), day, ''
        ) AS '\0',
        appid, appname, adspacetype, adspacetypename, channelid, client, networkmannername, ispname,
        keywords, provincename, cityname
        FROM dated
    )
SELECT left(user_id, -10) AS user_id, rtrim(right(user_id, 10)) AS log_day, tag, weight
FROM (WITH ad_log AS (SELECT * FROM marked) SELECT * FROM $user_profile_without_areas)
