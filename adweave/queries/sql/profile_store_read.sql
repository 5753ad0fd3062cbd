SELECT row_key, run_day, pieces[i] AS tag, sum(pieces[i + 1]::BIGINT)::BIGINT AS weight
FROM (SELECT *, unnest(range(1, len(pieces), 2)) AS i FROM $sound_cells)
GROUP BY ALL
