WITH purchases AS (SELECT * FROM txns)
SELECT * FROM $corrected_purchases
