SELECT
    response_id,
    verdict,
    if(verdict = 'ok', len(points), 0)::INTEGER AS n_pois,
    if(verdict = 'ok', len(area_items), 0)::INTEGER AS n_areas
FROM $parsed_responses
