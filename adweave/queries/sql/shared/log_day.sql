CASE WHEN $valid_time IS NULL THEN 'unknown' ELSE left(requestdate, 10) END
