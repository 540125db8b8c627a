SELECT customer_id, last_purchase,
       coalesce(DATE '2025-01-01' - last_purchase, 0)::INT AS recency,
       frequency, coalesce(monetary, 0) AS monetary
FROM $purchase_totals
WHERE customer_id IS NOT NULL
