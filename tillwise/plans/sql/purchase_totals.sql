SELECT customer_id, max(txn_date) AS last_purchase, count(*) AS frequency,
       sum(amount)::DECIMAL(20,2) AS monetary
FROM txns
GROUP BY customer_id
