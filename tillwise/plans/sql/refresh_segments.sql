WITH earlier AS $rfm_segments_quantile,
buyers AS (SELECT *, 0 AS cohort FROM $measures_after_feed)
SELECT customer_id, earlier.rfm_segment AS old_segment, later.rfm_segment AS new_segment,
       later.rfm_total
FROM $quantile_scores AS later LEFT JOIN earlier USING (customer_id)
WHERE old_segment IS DISTINCT FROM new_segment
