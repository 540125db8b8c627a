WITH scored AS (
    SELECT *, avg(cart_abandons_30d) OVER (PARTITION BY rfm_segment) AS usual_carts
    FROM $rfm_segments_quantile LEFT JOIN behavior USING (customer_id)
), chosen AS (
    SELECT 'retention' AS campaign, * FROM scored WHERE rfm_segment IN ('Champion', 'Loyal')
    UNION ALL
    SELECT 'win_back', * FROM scored WHERE recency > 60 AND m_score >= 4
    UNION ALL
    SELECT 'cart_reminder', *
    FROM scored WHERE rfm_segment = 'Potential' AND cart_abandons_30d > usual_carts
)
SELECT campaign, customer_id,
       row_number() OVER (PARTITION BY campaign ORDER BY monetary DESC, customer_id) AS priority,
       rfm_segment, recency, monetary, channel
FROM chosen JOIN customers USING (customer_id)
