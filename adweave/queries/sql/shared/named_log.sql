SELECT ad_log.*, coalesce(names.app_name, ad_log.appname, '') AS app_name
FROM ad_log LEFT JOIN $app_dict_load names ON names.appid = coalesce(ad_log.appid, '')
