SELECT customer_id, coalesce(DATE '2025-04-01' - max(txn_date), 0)::INT AS recency,
       count(*) AS frequency, coalesce(sum(amount), 0)::DECIMAL(20,2) AS monetary
FROM $append_txn_feed
WHERE customer_id IS NOT NULL
GROUP BY customer_id
