WITH links AS (SELECT DISTINCT user_id AS src, unnest(identifiers) AS dst FROM $identified_log)
SELECT node AS identifier, label AS person_id FROM $components
