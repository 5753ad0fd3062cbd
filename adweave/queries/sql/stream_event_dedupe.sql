SELECT
    min(line_no) AS line_no,
    sessionid,
    requestmode,
    arg_min(requestdate, line_no) AS requestdate,
    count(*) AS n_copies
FROM $typed_lines
GROUP BY sessionid, requestmode, if(regexp_matches(sessionid, $visible), NULL, line_no)
