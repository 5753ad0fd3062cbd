WITH around AS (
    SELECT geohash AS cell, x + dx AS x, y + dy AS y, abs(dx) + abs(dy) AS steps
    FROM $unresolved_cells, range(-1, 2) east (dx), range(-1, 2) north (dy)
    WHERE steps > 0
)
SELECT
    cell AS geohash,
    first(donor ORDER BY steps, donor) AS donor_geohash,
    first(areas ORDER BY steps, donor) AS areas,
    count(*)::INTEGER AS n_donors
FROM (SELECT *, $geohash AS donor FROM around) JOIN area_cache ON area_cache.geohash = donor
WHERE areas <> ''
GROUP BY cell
