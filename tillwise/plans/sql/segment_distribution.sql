SELECT rfm_segment, customers, 100 * customers / nullif(sum(customers) OVER (), 0) AS pct_of_buyers
FROM $segment_totals
