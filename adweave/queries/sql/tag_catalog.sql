SELECT
    family,
    tag,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT person_id) AS n_persons,
    sum(weight)::BIGINT AS weight
FROM $seven_families JOIN $persons ON identifier = user_id
GROUP BY family, tag
