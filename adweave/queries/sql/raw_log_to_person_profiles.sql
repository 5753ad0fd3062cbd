WITH ad_log AS $typed_lines
SELECT person_id, n_identifiers, n_rows, n_tags, total_weight
FROM $identity_person_summary
JOIN (
    SELECT person_id, count(*) FILTER (weight > 0) AS n_tags, sum(weight)::BIGINT AS total_weight
    FROM $person_profile_job
    GROUP BY person_id
) USING (person_id)
