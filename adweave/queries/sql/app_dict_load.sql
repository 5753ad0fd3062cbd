SELECT fields[5] AS appid, arg_max(fields[2], line_no) AS app_name
FROM (SELECT line_no, string_split(line, chr(9)) AS fields FROM app_dict_lines)
WHERE len(fields) >= 5
GROUP BY 1
