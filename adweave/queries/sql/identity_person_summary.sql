SELECT
    person_id,
    len(list_distinct(flatten(list(identifiers)))) AS n_identifiers,
    count(DISTINCT user_id) AS n_user_ids,
    count(*) AS n_rows,
    min(requestdate) FILTER ($valid_time IS NOT NULL) AS first_seen,
    max(requestdate) FILTER ($valid_time IS NOT NULL) AS last_seen
FROM $person_log
GROUP BY person_id
