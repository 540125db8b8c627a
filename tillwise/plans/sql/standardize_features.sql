SELECT customer_id,
       max(z) FILTER (axis = 0) AS z_recency,
       max(z) FILTER (axis = 1) AS z_frequency,
       max(z) FILTER (axis = 2) AS z_monetary,
       max(z) FILTER (axis = 3) AS z_app_sessions_30d,
       max(z) FILTER (axis = 4) AS z_pages_viewed_30d,
       max(z) FILTER (axis = 5) AS z_cart_abandons_30d,
       max(z) FILTER (axis = 6) AS z_wishlist_items,
       max(z) FILTER (axis = 7) AS z_email_opens_30d,
       max(z) FILTER (axis = 8) AS z_referrals_made
FROM $scaled_values
GROUP BY customer_id
