SELECT 'ad_slot' AS family, * FROM $tag_ad_slot
UNION ALL SELECT 'app', * FROM $tag_app
UNION ALL SELECT 'channel', * FROM $tag_channel
UNION ALL SELECT 'device', * FROM $tag_device
UNION ALL SELECT 'keywords', * FROM $tag_keywords
UNION ALL SELECT 'region', * FROM $tag_region
