SELECT customers AS champions, revenue AS champion_revenue,
       100 * customers / nullif(sum(customers) OVER (), 0) AS pct_of_buyers,
       100 * revenue / nullif(sum(revenue) OVER (), 0) AS pct_of_revenue
FROM $segment_totals
QUALIFY rfm_segment = 'Champion'
