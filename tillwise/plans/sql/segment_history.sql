SELECT customer_id, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS valid_to,
       rfm_segment, previous_segment
FROM (
    SELECT *,
           lag(rfm_segment) OVER (PARTITION BY customer_id ORDER BY snapshot_date)
               AS previous_segment
    FROM $monthly_segment_snapshots
)
WHERE previous_segment IS DISTINCT FROM rfm_segment
