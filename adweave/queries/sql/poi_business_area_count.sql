SELECT business_area, count(*) AS n
FROM (SELECT unnest(points) ->> 'businessarea' AS business_area FROM $parsed_responses)
WHERE business_area NOT IN ('', '[]')
GROUP BY business_area
