-- Ratios are cut off after three decimals by integer division, which keeps their rounding exact.
SELECT age, gender, city, channel, count(*) AS high_value_count,
       round((1000 * sum(total_spend))::BIGINT // count(*) * 0.001, 2)::DECIMAL(20,2) AS avg_spend,
       round((1000 * sum(order_count))::BIGINT // count(*) * 0.001, 1)::DOUBLE AS avg_orders
FROM $high_value_customers JOIN customers USING (customer_id)
GROUP BY ALL
ORDER BY high_value_count DESC, age, gender, city, channel
LIMIT 15
