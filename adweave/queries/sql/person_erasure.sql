WITH
    known AS $identity_components_guarded,
    requests AS (SELECT DISTINCT row_key AS identifier FROM profile_cells WHERE run_day = '2024-06-16'),
    persons AS (
        SELECT identifier, person_id FROM known WHERE NOT is_hub
        UNION ALL
        SELECT identifier, identifier FROM requests ANTI JOIN known USING (identifier)
    ),
    carried AS (
        SELECT row_no, unnest(identifiers) AS identifier
        FROM (SELECT row_number() OVER () AS row_no, identifiers FROM $identified_log)
    )
SELECT
    identifier,
    if(person_id IS NULL, 'refused', 'erased') AS outcome,
    person_id,
    coalesce(sizes.n, 0) AS n_identifiers,
    coalesce(log_rows.n, 0) AS n_log_rows,
    coalesce(cells.n, 0) AS n_cells
FROM requests
LEFT JOIN persons USING (identifier)
LEFT JOIN (SELECT person_id, count(*) AS n FROM persons GROUP BY ALL) sizes USING (person_id)
LEFT JOIN (
    SELECT person_id, count(DISTINCT row_no) AS n FROM carried JOIN persons USING (identifier) GROUP BY ALL
) log_rows USING (person_id)
LEFT JOIN (
    SELECT person_id, count(*) AS n FROM profile_cells JOIN persons ON identifier = row_key GROUP BY ALL
) cells USING (person_id)
