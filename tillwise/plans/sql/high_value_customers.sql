SELECT customer_id, monetary AS total_spend, frequency AS order_count
FROM $purchase_totals
QUALIFY monetary * count(monetary) OVER () > 2 * sum(monetary) OVER ()
