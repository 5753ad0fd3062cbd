WITH
    ids AS (
        SELECT identifier, id_kind, substr(identifier, length(id_kind) + 3) AS value FROM $user_all_ids
    ),
    links AS (
        SELECT user_id AS src, unnest(identifiers) AS dst FROM $identified_log
        UNION
        SELECT plain.identifier, hashed.identifier
        FROM ids plain JOIN ids hashed
            ON hashed.id_kind = plain.id_kind || 'M' AND lower(hashed.value) = md5(plain.value)
        UNION
        SELECT plain.identifier, hashed.identifier
        FROM ids plain JOIN ids hashed
            ON hashed.id_kind = plain.id_kind || 'S' AND lower(hashed.value) = sha1(plain.value)
    )
SELECT node AS identifier, label AS person_id FROM $components
