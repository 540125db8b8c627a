-- Every data line with the reason why the loads refuse it, if they do.
WITH parsed AS $csv_records,
checked AS (
    SELECT *, cells[if(source_table = 'txns_csv', 2, 1)].whole AS customer,
           coalesce(fault, if(customer IS NOT NULL AND customer NOT IN (
               SELECT key_value FROM parsed WHERE source_table = 'customers_csv' AND fault IS NULL
           ), 'unknown_customer', NULL)) AS objection
    FROM parsed
)
SELECT *,
       coalesce(objection, if(
           line_id > min(line_id) OVER (PARTITION BY source_table, key_value, objection),
           'repeated_key', NULL)) AS reason
FROM checked
