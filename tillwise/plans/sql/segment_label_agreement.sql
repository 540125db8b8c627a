WITH given AS (
    SELECT customer_id, true_segment
    FROM txns WHERE true_segment IS NOT NULL GROUP BY customer_id, true_segment
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, true_segment) = 1
)
SELECT true_segment, rfm_segment, count(*) AS customers,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY true_segment) AS pct_of_label
FROM $rfm_segments_quantile LEFT JOIN given USING (customer_id)
GROUP BY true_segment, rfm_segment
