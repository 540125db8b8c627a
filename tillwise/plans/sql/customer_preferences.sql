WITH categories AS (
    SELECT customer_id, category AS top_category,
           coalesce(sum(amount), 0)::DECIMAL(20,2) AS category_spend
    FROM txns WHERE category IS NOT NULL GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY category_spend DESC, category) = 1
), payments AS (
    SELECT customer_id, payment AS top_payment, count(*) AS payment_count
    FROM txns WHERE payment IS NOT NULL GROUP BY customer_id, payment
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY payment_count DESC, payment) = 1
)
SELECT customer_id, rfm_segment, top_category, category_spend, top_payment, payment_count
FROM $rfm_segments_quantile
LEFT JOIN categories USING (customer_id)
LEFT JOIN payments USING (customer_id)
