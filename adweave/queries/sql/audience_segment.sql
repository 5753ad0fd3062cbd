SELECT identifier, person_id, app_weight
FROM $persons
JOIN (
    SELECT person_id, (sum(weight) FILTER (tag IN ('APP澄屿视频', 'APP岚汀快报')))::BIGINT AS app_weight
    FROM $person_profile_job
    WHERE weight > 0
    GROUP BY person_id
    HAVING app_weight >= 2 AND bool_or(tag = 'DV201') AND NOT bool_or(tag = 'DV102')
) USING (person_id)
