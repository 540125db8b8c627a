SELECT customer_id, recency, monetary / 1000 AS monetary_thousands, rfm_segment
FROM $rfm_segments_quantile
