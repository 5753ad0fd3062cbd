SELECT
    adorderid,
    count(*) AS n_shows,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT person_id) AS n_persons,
    count(DISTINCT person_id) FILTER (own_shows >= 3) AS n_persons_3plus,
    n_shows / n_persons AS frequency
FROM (
    SELECT adorderid, user_id, person_id, count(*) OVER (PARTITION BY adorderid, person_id) AS own_shows
    FROM $person_log
    WHERE requestmode = 2 AND iseffective = 1 AND adorderid <> 0
)
GROUP BY adorderid
