SELECT
    $log_day AS log_day,
    count(*) FILTER (NOT added) AS n_before,
    count(*) FILTER (added) AS n_added,
    count(*) AS n_after
FROM (SELECT requestdate, false AS added FROM ad_log UNION ALL SELECT requestdate, true FROM $typed_lines)
GROUP BY 1
