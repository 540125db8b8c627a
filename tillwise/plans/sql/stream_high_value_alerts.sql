WITH opening AS $purchase_totals,
running AS (
    SELECT customer_id, txn_id, booked_at, coalesce(monetary, 0) AS spent_before,
           spent_before + sum(coalesce(amount, 0))
               OVER (PARTITION BY customer_id ORDER BY booked_at, txn_id) AS spent,
           (SELECT count(monetary) FROM opening) AS spenders,
           (SELECT 2 * sum(monetary) FROM opening) AS twice_all_spend
    FROM $new_purchases LEFT JOIN opening USING (customer_id)
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, txn_id, booked_at, spent::DECIMAL(20,2) AS total_spend
FROM running
WHERE spent_before * spenders <= twice_all_spend AND spent * spenders > twice_all_spend
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY booked_at, txn_id) = 1
