SELECT DISTINCT * FROM txn_feed ANTI JOIN txns USING (txn_id)
