-- One row per buyer and clustering feature, with that feature's scaling.
WITH raw AS (
    SELECT customer_id, unnest(range(9)) AS axis,
           unnest([recency, frequency, monetary, app_sessions_30d, pages_viewed_30d,
                   cart_abandons_30d, wishlist_items, email_opens_30d, referrals_made]) AS value
    FROM $customer_features
), scaling AS (
    SELECT axis, avg(value) AS mean, if(min(value) < max(value), 1 / stddev_pop(value), 0) AS factor
    FROM raw
    GROUP BY axis
)
SELECT *, (value - mean) * factor AS z FROM raw JOIN scaling USING (axis)
