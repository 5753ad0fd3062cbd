SELECT user_id, '2024-06-16' AS run_day, tag, sum(weight)::BIGINT AS weight
FROM $seven_families
GROUP BY ALL
