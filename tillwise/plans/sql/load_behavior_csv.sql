SELECT key_value AS customer_id,
       cells[2].whole::INT AS app_sessions_30d,
       cells[3].whole::INT AS pages_viewed_30d,
       cells[4].whole::INT AS cart_abandons_30d,
       cells[5].whole::INT AS wishlist_items,
       cells[6].whole::INT AS support_tickets,
       cells[7].whole::INT AS email_opens_30d,
       cells[8].whole::INT AS referrals_made
FROM $csv_verdicts
WHERE source_table = 'behavior_csv' AND reason IS NULL
