-- Ratios are cut off after three decimals by integer division, which keeps their rounding exact.
SELECT city, channel, count(DISTINCT customer_id) AS customers,
       sum(amount)::DECIMAL(20,2) AS total_revenue,
       round((1000 * sum(amount))::BIGINT // count(amount) * 0.001, 2)::DECIMAL(20,2)
           AS avg_order_value,
       round((1000 * sum(amount))::BIGINT // count(DISTINCT customer_id) * 0.001, 2)::DECIMAL(20,2)
           AS ltv_per_customer
FROM txns JOIN customers USING (customer_id)
GROUP BY ALL
ORDER BY ltv_per_customer DESC NULLS FIRST, city, channel
LIMIT 15
