SELECT user_id, tag, sum(weight)::BIGINT AS weight FROM $six_families GROUP BY ALL
