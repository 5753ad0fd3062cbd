-- The smallest node that each node of "links" can reach, by passing labels on until none shrinks.
WITH RECURSIVE
    both_ways AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
    labels (node, label) USING KEY (node) AS (
        SELECT DISTINCT src, src FROM both_ways
        UNION ALL
        SELECT dst, min(changed.label)
        FROM labels changed
        JOIN both_ways ON src = changed.node
        JOIN recurring.labels settled ON settled.node = dst
        WHERE changed.label < settled.label
        GROUP BY dst
    )
SELECT * FROM labels
