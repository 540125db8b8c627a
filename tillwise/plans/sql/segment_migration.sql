WITH snapshots AS $monthly_segment_snapshots,
moves AS (
    SELECT coalesce(earlier.rfm_segment, 'New') AS from_segment, later.rfm_segment AS to_segment,
           later.monetary - coalesce(earlier.monetary, 0) AS added
    FROM snapshots AS later
    LEFT JOIN snapshots AS earlier
        ON earlier.customer_id = later.customer_id AND earlier.snapshot_date = DATE '2024-10-01'
    WHERE later.snapshot_date = DATE '2025-01-01'
)
SELECT from_segment, to_segment, count(*) AS customers,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS pct_of_from,
       sum(added)::DECIMAL(20,2) AS revenue_change
FROM moves
GROUP BY from_segment, to_segment
