SELECT rfm_segment, count(customer_id) AS customers,
       coalesce(sum(monetary), 0)::DECIMAL(20,2) AS revenue
FROM (SELECT band AS rfm_segment FROM $tile_bands)
LEFT JOIN $rfm_segments_quantile USING (rfm_segment)
GROUP BY rfm_segment
