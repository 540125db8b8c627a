-- The nearest persona for the enclosing statement's `points`, which are shaped like scaled_values.
WITH targets AS (
    SELECT persona_id, persona, unnest(range(9)) AS axis,
           unnest([recency, frequency, monetary, app_sessions_30d, pages_viewed_30d,
                   cart_abandons_30d, wishlist_items, email_opens_30d, referrals_made]) AS target
    FROM personas
)
SELECT customer_id, persona_id, persona, sqrt(sum(((value - target) * factor) ** 2)) AS distance
FROM points JOIN targets USING (axis)
GROUP BY customer_id, persona_id, persona
HAVING bool_and(isfinite(target))
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY round(distance, 12), persona_id) = 1
