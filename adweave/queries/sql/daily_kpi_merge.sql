SELECT
    $log_day AS log_day,
    coalesce(provincename, '') AS provincename,
    unnest($nine_metrics),
    CASE count(line_no) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END
        AS merge_action
FROM (SELECT * FROM ad_log UNION ALL BY NAME SELECT * FROM $typed_lines)
GROUP BY 1, 2
