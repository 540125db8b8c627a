SELECT channel, coalesce(sum(amount), 0)::DECIMAL(20,2) AS total_revenue, avg(amount) AS avg_order,
       count(amount) AS transactions, total_revenue / any_value(won) AS ltv_per_customer
FROM txns
JOIN (SELECT *, count(*) OVER (PARTITION BY channel) AS won FROM customers) USING (customer_id)
WHERE channel IS NOT NULL
GROUP BY channel
