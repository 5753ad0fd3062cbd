SELECT
    row_key,
    tag,
    sum(weight * pow(0.5, age / 14)) AS score,
    count(*) AS n_runs,
    max(run_day) AS last_day
FROM (SELECT *, DATE '2024-06-16' - try_cast(run_day AS DATE) AS age FROM $profile_store_read)
WHERE regexp_full_match(run_day, '\d{4}-\d\d-\d\d') AND run_day >= '0001' AND age >= 0
GROUP BY ALL
