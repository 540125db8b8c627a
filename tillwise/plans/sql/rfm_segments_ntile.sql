WITH tiled AS (
    SELECT customer_id, (DATE '2025-01-01' - last_purchase)::INT AS recency_days,
           frequency, monetary,
           ntile(5) OVER (ORDER BY last_purchase DESC NULLS LAST, customer_id)::INT AS r_score,
           ntile(5) OVER (ORDER BY frequency, customer_id)::INT AS f_score,
           ntile(5) OVER (ORDER BY monetary, customer_id)::INT AS m_score
    FROM $purchase_totals
)
SELECT tiled.*, r_score + f_score + m_score AS rfm_total, band AS rfm_segment
FROM tiled JOIN $tile_bands ON r_score + f_score + m_score BETWEEN lowest AND highest
