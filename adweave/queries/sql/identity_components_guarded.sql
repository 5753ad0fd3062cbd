WITH
    hubs AS (SELECT identifier FROM $identity_hub_ids),
    trusted AS (
        SELECT *
        FROM (SELECT DISTINCT identifiers, unnest(identifiers) AS identifier FROM $identified_log)
        ANTI JOIN hubs USING (identifier)
    ),
    links AS (
        SELECT a.identifier AS src, b.identifier AS dst FROM trusted a JOIN trusted b USING (identifiers)
    )
SELECT node AS identifier, label AS person_id, false AS is_hub FROM $components
UNION ALL
SELECT identifier, identifier, true FROM hubs
