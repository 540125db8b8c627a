WITH refreshed AS (
    SELECT * FROM $upsert_behavior WHERE refresh_id IS NOT NULL
), points AS (
    SELECT customer_id, axis, factor,
           if(axis < 3, value, coalesce([app_sessions_30d, pages_viewed_30d, cart_abandons_30d,
               wishlist_items, email_opens_30d, referrals_made][axis - 2], 0)) AS value
    FROM $scaled_values JOIN refreshed USING (customer_id)
)
SELECT customer_id, refresh_id, persona_id, distance
FROM $nearest_personas JOIN refreshed USING (customer_id)
