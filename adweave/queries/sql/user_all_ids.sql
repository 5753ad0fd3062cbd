SELECT
    identifier,
    split_part(identifier, ':', 1) AS id_kind,
    count(*) AS n_rows,
    count(*) FILTER (identifier = user_id) AS n_first
FROM (SELECT user_id, unnest(identifiers) AS identifier FROM $identified_log)
GROUP BY identifier
