WITH
    old AS $persons,
    both_logs AS (SELECT * FROM ad_log UNION ALL BY NAME SELECT * FROM $typed_lines),
    new AS (WITH ad_log AS (SELECT * FROM both_logs) SELECT * FROM $persons)
SELECT
    identifier,
    old.person_id AS old_person_id,
    new.person_id,
    CASE
        WHEN old.person_id IS NULL THEN 'inserted'
        WHEN old.person_id = new.person_id THEN 'kept'
        ELSE 'updated'
    END AS merge_action
FROM new LEFT JOIN old USING (identifier)
