WITH links AS (
    SELECT src_id AS src, dst_id AS dst FROM graph_edges
    UNION ALL
    SELECT vertex_id, vertex_id FROM graph_vertices
)
SELECT vertex_id, label AS component_id, full_name, age, count(*) OVER (PARTITION BY label) AS n_members
FROM graph_vertices JOIN $components ON node = vertex_id
