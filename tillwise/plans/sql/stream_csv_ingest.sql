SELECT key_value AS txn_id, cells[2].whole AS customer_id, cells[3].day AS txn_date,
       cells[4].amount AS amount, cells[5].text AS category, cells[6].text AS payment,
       cells[7].text AS true_segment, file_name
FROM $csv_verdicts
WHERE source_table = 'txns_csv' AND reason IS NULL
