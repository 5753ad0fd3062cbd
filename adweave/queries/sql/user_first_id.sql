SELECT user_id, count(*) AS n_rows FROM $identified_log GROUP BY user_id
