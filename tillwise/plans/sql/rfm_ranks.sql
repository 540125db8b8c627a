SELECT customer_id,
       row_number() OVER (ORDER BY recency, customer_id) AS recency_rank,
       row_number() OVER (ORDER BY frequency, customer_id) AS frequency_rank,
       row_number() OVER (ORDER BY monetary, customer_id) AS monetary_rank
FROM $rfm_features
