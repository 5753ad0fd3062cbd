SELECT * FROM $app_kpi_all WHERE app_name IN ('澄屿视频', '岚汀快报', 'QelmoTV')
