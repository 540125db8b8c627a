SELECT child_table, customer_id, count(*) AS orphan_rows,
       sum(amount)::DECIMAL(20,2) AS orphan_amount
FROM (
    SELECT 'txns' AS child_table, customer_id, amount FROM txns WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'behavior', customer_id, NULL FROM behavior
) ANTI JOIN customers USING (customer_id)
GROUP BY ALL
