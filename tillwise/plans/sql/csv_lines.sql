-- Every line of the three exports, with the declared type, or text length, of each field.
SELECT 'customers_csv' AS source_table, *, ['bigint', 'int', '10', '30', 'date', '20'] AS kinds
FROM customers_csv
UNION ALL
SELECT 'txns_csv', *, ['bigint', 'bigint', 'date', 'amount', '30', '20', '20'] FROM txns_csv
UNION ALL
SELECT 'behavior_csv', *, ['bigint', 'int', 'int', 'int', 'int', 'int', 'int', 'int']
FROM behavior_csv
