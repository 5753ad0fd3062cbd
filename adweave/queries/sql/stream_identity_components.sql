SELECT * FROM $persons
