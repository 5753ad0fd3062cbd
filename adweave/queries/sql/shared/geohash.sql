-- Of the grid cell x, y: 40 bits taken from x and y in turn, five to a digit.
array_to_string(list_transform(range(8), lambda digit: '0123456789bcdefghjkmnpqrstuvwxyz'[
    1 + list_sum(list_transform(range(5 * digit, 5 * digit + 5), lambda place:
        ((CASE place % 2 WHEN 0 THEN x ELSE y END >> (19 - place // 2)) & 1) << (4 - place % 5)
    ))::INTEGER
]), '')
