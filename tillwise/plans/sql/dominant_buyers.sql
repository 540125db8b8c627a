SELECT customer_id,
       ['recency', 'frequency', 'monetary', 'app_sessions_30d', 'pages_viewed_30d',
        'cart_abandons_30d', 'wishlist_items', 'email_opens_30d', 'referrals_made'][axis + 1]
           AS feature,
       z * z / nullif(sum(z * z) OVER (PARTITION BY axis), 0) AS variance_share
FROM $scaled_values
QUALIFY variance_share > 0.01
