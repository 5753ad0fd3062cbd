CASE
    WHEN regexp_full_match(requestdate, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND requestdate >= '0001'
    THEN try_cast(requestdate AS TIMESTAMP)
END
