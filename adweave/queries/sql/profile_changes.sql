WITH
    tags AS $profile_store_read,
    old AS (SELECT row_key, tag, weight AS old_weight FROM tags WHERE run_day = '2024-06-02'),
    new AS (SELECT row_key, tag, weight AS new_weight FROM tags WHERE run_day = '2024-06-09')
SELECT
    *,
    CASE WHEN old_weight IS NULL THEN 'added' WHEN new_weight IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind
FROM old FULL JOIN new USING (row_key, tag)
WHERE old_weight IS DISTINCT FROM new_weight AND row_key IN (
    SELECT row_key FROM $sound_cells WHERE run_day IN ('2024-06-02', '2024-06-09')
    GROUP BY row_key HAVING count(*) = 2
)
