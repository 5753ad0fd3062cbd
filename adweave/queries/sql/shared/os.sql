CASE client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' ELSE '其他' END
