SELECT *
FROM (SELECT *, string_split(tag_text, ',') AS pieces FROM profile_cells)
WHERE tag_text = '' OR (
    len(pieces) % 2 = 0
    AND list_bool_and(
        list_transform(pieces, lambda piece, i: i % 2 = 1 OR regexp_full_match(piece, '[0-9]{1,9}'))
    )
)
