SELECT fields[1] AS raw_value, arg_max(fields[2], line_no) AS code
FROM (SELECT line_no, string_split(rtrim(line, chr(9)), chr(9)) AS fields FROM device_dict_lines)
WHERE len(fields) >= 2
GROUP BY 1
