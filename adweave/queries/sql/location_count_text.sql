SELECT provincename, cityname, format('({},({},{}))', ct, provincename, cityname) AS line
FROM $location_count_table
