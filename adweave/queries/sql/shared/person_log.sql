SELECT * FROM $identified_log JOIN $persons ON identifier = user_id
