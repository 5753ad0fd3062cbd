WITH positions AS (SELECT response_id, req_long AS "long", req_lat AS lat FROM geocode_responses)
SELECT * FROM $located
