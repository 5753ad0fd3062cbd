SELECT * EXCLUDE (location) FROM $latest_mentions
