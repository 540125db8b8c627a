SELECT customer_id, recency, frequency, monetary,
       coalesce(app_sessions_30d, 0) AS app_sessions_30d,
       coalesce(pages_viewed_30d, 0) AS pages_viewed_30d,
       coalesce(cart_abandons_30d, 0) AS cart_abandons_30d,
       coalesce(wishlist_items, 0) AS wishlist_items,
       coalesce(support_tickets, 0) AS support_tickets,
       coalesce(email_opens_30d, 0) AS email_opens_30d,
       coalesce(referrals_made, 0) AS referrals_made,
       age, channel,
       CASE channel WHEN 'Web' THEN 1 WHEN 'In-Store' THEN 2 ELSE 0 END AS channel_enc
FROM $rfm_features
LEFT JOIN behavior USING (customer_id)
LEFT JOIN customers USING (customer_id)
