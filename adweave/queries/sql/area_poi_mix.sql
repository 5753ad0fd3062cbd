SELECT
    business_area,
    category,
    n_pois,
    n_pois / sum(n_pois) OVER (PARTITION BY business_area) AS poi_share,
    coalesce(n_users, 0) AS n_users
FROM (
    SELECT business_area, split_part(coalesce(poi_type, ''), ';', 1) AS category, count(*) AS n_pois
    FROM $poi_catalog
    WHERE business_area IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (SELECT tag, count(*) AS n_users FROM $tag_business_area GROUP BY tag) ON tag = business_area
