list_filter(
    [try_cast(regexp_extract(
        text, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*\z', 1
    ) AS DOUBLE)],
    lambda number: isfinite(number)
)[1]
