SELECT rfm_segment, revenue, revenue / 1000000 AS revenue_millions FROM $segment_totals
