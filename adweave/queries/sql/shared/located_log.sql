WITH positions AS (SELECT * FROM ad_log) SELECT * FROM $located
