SELECT grouping(city, channel, rfm_segment)::INT AS rolled_up, city, channel, rfm_segment,
       count(*) AS buyers, sum(frequency)::BIGINT AS transactions,
       sum(monetary)::DECIMAL(20,2) AS total_revenue, avg(monetary) AS ltv_per_customer
FROM $rfm_segments_quantile JOIN customers USING (customer_id)
GROUP BY CUBE (city, channel, rfm_segment)
HAVING count(*) > 0
