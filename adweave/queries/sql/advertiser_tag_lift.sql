WITH reached AS (
    SELECT advertisersid, person_id, bool_or(requestmode = 3) AS clicked
    FROM $person_log
    WHERE iseffective = 1 AND advertisersid != 0
    GROUP BY ALL
    HAVING bool_or(requestmode = 2)
)
SELECT
    advertisersid,
    tag,
    count(*) AS n_reached,
    count(*) FILTER (clicked) AS n_clickers,
    n_clickers / n_reached AS click_share,
    click_share / nullif(any_value(overall), 0) AS lift
FROM (SELECT *, avg(clicked::INTEGER) OVER (PARTITION BY advertisersid) AS overall FROM reached)
JOIN $person_profile_job USING (person_id)
WHERE weight > 0
GROUP BY advertisersid, tag
HAVING n_reached >= 10
