SELECT * FROM $six_families UNION ALL SELECT 'business_area', * FROM $tag_business_area
