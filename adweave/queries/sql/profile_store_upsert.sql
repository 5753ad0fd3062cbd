-- The order of a cell's pairs carries no meaning. They are written sorted, so that reruns agree.
WITH put AS (
    SELECT user_id AS row_key, run_day, string_agg(pair, ',' ORDER BY pair) AS tag_text
    FROM (SELECT *, tag || ',' || weight AS pair FROM $user_profile_job)
    GROUP BY ALL
)
SELECT
    row_key,
    run_day,
    coalesce(put.tag_text, old.tag_text) AS tag_text,
    CASE
        WHEN put.tag_text IS NULL THEN 'kept'
        WHEN old.tag_text IS NULL THEN 'inserted'
        ELSE 'replaced'
    END AS merge_action
FROM profile_cells old FULL JOIN put USING (row_key, run_day)
