WITH uses AS (SELECT user_id, tag, count(*) OVER (PARTITION BY tag) AS n FROM $tag_app)
SELECT
    *,
    n_both / (n_a + n_b - n_both) AS jaccard,
    n_both * (SELECT count(DISTINCT user_id) FROM uses) / (n_a * n_b) AS lift
FROM (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
    FROM uses a JOIN uses b ON a.user_id = b.user_id AND a.tag < b.tag
    GROUP BY ALL
)
WHERE n_both >= 3
