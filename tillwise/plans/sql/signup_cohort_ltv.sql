WITH members AS (
    SELECT customer_id, channel, date_trunc('month', signup_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month, channel) AS cohort_size
    FROM customers
    WHERE signup_date IS NOT NULL
), months AS (
    SELECT cohort_month, channel,
           greatest(date_diff('month', cohort_month, txn_date), 0)::INT AS month_offset,
           cohort_size, count(DISTINCT customer_id) AS buyers,
           coalesce(sum(amount), 0)::DECIMAL(20,2) AS revenue
    FROM txns JOIN members USING (customer_id)
    WHERE txn_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(revenue) OVER (PARTITION BY cohort_month, channel ORDER BY month_offset) / cohort_size
           AS cumulative_ltv
FROM months
