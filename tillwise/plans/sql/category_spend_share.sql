WITH cells AS (
    SELECT rfm_segment, category, sum(amount) AS total
    FROM txns JOIN $rfm_segments_quantile USING (customer_id)
    WHERE category IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT DISTINCT category, unnest((SELECT list(band) FROM $tile_bands)) AS rfm_segment FROM cells
)
SELECT rfm_segment, category, coalesce(total, 0)::DECIMAL(20,2) AS spend,
       100 * spend / nullif(sum(total) OVER (PARTITION BY rfm_segment), 0) AS pct_of_segment
FROM grid LEFT JOIN cells USING (rfm_segment, category)
