WITH purchases AS $append_txn_feed
SELECT customer_id, max(txn_date) AS last_purchase,
       coalesce(DATE '2025-04-01' - last_purchase, 0)::INT AS recency,
       count(*) AS frequency, coalesce(sum(amount), 0)::DECIMAL(20,2) AS monetary
FROM $corrected_purchases
WHERE customer_id IS NOT NULL
GROUP BY customer_id
