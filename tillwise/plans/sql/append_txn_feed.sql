SELECT * FROM txns
UNION ALL
SELECT DISTINCT * EXCLUDE (booked_at) FROM txn_feed ANTI JOIN txns USING (txn_id)
