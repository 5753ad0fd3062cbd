WITH persons AS $persons
SELECT person_id, '2024-06-16' AS run_day, tag, sum(weight)::BIGINT AS weight
FROM (
    SELECT person_id, tag, weight FROM $seven_families JOIN persons ON identifier = user_id
    UNION ALL
    SELECT person_id, identifier, 0 FROM persons
)
GROUP BY ALL
