SELECT
    person_id,
    family,
    row_number() OVER (PARTITION BY person_id, family ORDER BY weight DESC, tag)::INTEGER AS tag_rank,
    tag,
    weight
FROM (
    SELECT person_id, family, tag, sum(weight)::BIGINT AS weight
    FROM $seven_families JOIN $persons ON identifier = user_id
    GROUP BY ALL
)
QUALIFY tag_rank <= 3
