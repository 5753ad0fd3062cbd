WITH ad_log AS $typed_lines
SELECT
    'location' AS report,
    provincename AS group_name,
    cityname AS subgroup_name,
    * EXCLUDE (provincename, cityname)
FROM $location_kpi_report
UNION ALL SELECT 'app', app_name, '', * EXCLUDE (app_name) FROM $app_kpi_all
UNION ALL SELECT 'network', networkmannername, '', * EXCLUDE (networkmannername) FROM $network_kpi_report
UNION ALL SELECT 'carrier', ispname, '', * EXCLUDE (ispname) FROM $carrier_kpi_report
UNION ALL SELECT 'device_type', device_type, '', * EXCLUDE (device_type) FROM $device_type_kpi_report
UNION ALL SELECT 'os', os, '', * EXCLUDE (os) FROM $os_kpi_report
