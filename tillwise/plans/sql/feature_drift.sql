WITH current_buyers AS (
    SELECT * FROM $refresh_rfm_features LEFT JOIN $upsert_behavior USING (customer_id)
), buyers AS (
    SELECT true AS is_old, * FROM $customer_features
    UNION ALL BY NAME
    SELECT false AS is_old, * FROM current_buyers
), points AS (
    SELECT is_old, unnest(range(9)) AS axis,
           unnest([recency, frequency, monetary, app_sessions_30d, pages_viewed_30d,
                   cart_abandons_30d, wishlist_items, email_opens_30d, referrals_made])::DOUBLE AS raw
    FROM buyers
), shares AS (
    SELECT is_old, axis, coalesce(raw, 0) AS value,
           count(*) FILTER (is_old) OVER below / nullif(count(*) FILTER (is_old) OVER everyone, 0)
           - count(*) FILTER (NOT is_old) OVER below
             / nullif(count(*) FILTER (NOT is_old) OVER everyone, 0) AS gap
    FROM points
    WINDOW everyone AS (PARTITION BY axis), below AS (PARTITION BY axis ORDER BY coalesce(raw, 0))
), features AS (
    SELECT unnest(range(9)) AS axis,
           unnest(['recency', 'frequency', 'monetary', 'app_sessions_30d', 'pages_viewed_30d',
                   'cart_abandons_30d', 'wishlist_items', 'email_opens_30d', 'referrals_made']) AS feature
)
SELECT feature, avg(value) FILTER (is_old) AS old_mean, avg(value) FILTER (NOT is_old) AS new_mean,
       if(count(DISTINCT value) FILTER (is_old) > 1,
          (new_mean - old_mean) / stddev_pop(value) FILTER (is_old), NULL) AS mean_shift,
       max(abs(gap)) AS ks_distance
FROM features LEFT JOIN shares USING (axis)
GROUP BY feature
