-- The rows of "positions" that lie in the service region, with their cell.
SELECT *, $geohash AS geohash
FROM (
    SELECT
        *,
        floor((degrees[1] + 180) / 360 * 1048576)::BIGINT AS x,
        floor((degrees[2] + 90) / 180 * 1048576)::BIGINT AS y
    FROM (
        SELECT *, list_transform(["long", lat], lambda text: $double_of_text) AS degrees
        FROM positions
    )
    WHERE degrees[1] BETWEEN 73 AND 135 AND degrees[2] BETWEEN 3 AND 54
)
