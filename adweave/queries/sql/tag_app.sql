SELECT user_id, 'APP' || coalesce(names.app_name, log.appname) AS tag, count(*) AS weight
FROM $identified_log log LEFT JOIN $app_dict_load names ON names.appid = coalesce(log.appid, '')
WHERE tag <> 'APP'
GROUP BY ALL
