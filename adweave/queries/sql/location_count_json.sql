SELECT * FROM $location_count_table
