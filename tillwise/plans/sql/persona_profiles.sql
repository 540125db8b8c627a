WITH members AS (
    SELECT persona_id, features.recency, features.frequency, features.monetary, app_sessions_30d,
           pages_viewed_30d, cart_abandons_30d, wishlist_items, email_opens_30d, referrals_made,
           rfm_total
    FROM $persona_assignment
    JOIN $customer_features AS features USING (customer_id)
    JOIN $rfm_segments_quantile USING (customer_id)
), profiles AS (
    SELECT persona_id, count(*) AS customers,
           round_even(10 * sum(COLUMNS(* EXCLUDE (persona_id))) / count(*), 0) / 10
    FROM members
    GROUP BY persona_id
)
SELECT *, quantile_cont(monetary, 0.75) OVER () AS monetary_q75,
       quantile_cont(recency, 0.33) OVER () AS recency_q33,
       quantile_cont(recency, 0.67) OVER () AS recency_q67,
       CASE WHEN monetary > monetary_q75 THEN 'High-Value'
            WHEN recency < recency_q33 THEN 'Active-Occasional'
            WHEN recency > recency_q67 THEN 'Dormant'
            ELSE 'Regular' END AS cluster_label
FROM profiles
