SELECT key_value AS customer_id, cells[2].whole::INT AS age, cells[3].text AS gender,
       cells[4].text AS city, cells[5].day AS signup_date, cells[6].text AS channel
FROM $csv_verdicts
WHERE source_table = 'customers_csv' AND reason IS NULL
