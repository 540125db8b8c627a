SELECT 'customers' AS table_name, count(*) AS row_count,
       count(DISTINCT customer_id) AS distinct_customers
FROM customers
UNION ALL SELECT 'txns', count(*), count(DISTINCT customer_id) FROM txns
UNION ALL SELECT 'behavior', count(*), count(DISTINCT customer_id) FROM behavior
