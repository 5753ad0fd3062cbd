WITH
    columns AS (SELECT *, row_number() OVER () AS position FROM (DESCRIBE ad_log)),
    numbers AS (
        SELECT column_name, column_type, fields[position] AS text
        FROM columns LEFT JOIN $split_lines ON n_fields >= 85
        WHERE column_type <> 'VARCHAR'
    )
SELECT
    column_name,
    count(CASE column_type WHEN 'INTEGER' THEN $int_of_text ELSE $double_of_text END) AS n_read,
    count(*) FILTER (text = '') AS n_empty,
    count(text) - n_read - n_empty AS n_unreadable
FROM numbers
GROUP BY column_name
