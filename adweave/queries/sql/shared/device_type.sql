CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END
