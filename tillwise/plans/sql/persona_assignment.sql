WITH points AS $scaled_values
SELECT * FROM $nearest_personas
