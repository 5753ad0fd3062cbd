SELECT identifier, n_neighbours, n_rows
FROM (
    SELECT identifier, count(DISTINCT neighbour) AS n_neighbours
    FROM (SELECT unnest([src, dst]) AS identifier, unnest([dst, src]) AS neighbour FROM $identity_edges)
    GROUP BY identifier
)
JOIN $user_all_ids USING (identifier)
WHERE n_neighbours > 20
