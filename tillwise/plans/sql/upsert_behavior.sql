SELECT * EXCLUDE (refreshed_at)
FROM (SELECT * FROM behavior UNION ALL BY NAME SELECT * FROM behavior_feed)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY refreshed_at DESC, refresh_id DESC) = 1
