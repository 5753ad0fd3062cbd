SELECT *, count(*) OVER (PARTITION BY person_id) AS n_identifiers FROM $persons
