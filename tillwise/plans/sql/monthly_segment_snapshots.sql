WITH buyers AS (
    SELECT day::DATE AS cohort, customer_id, (day::DATE - max(txn_date))::INT AS recency,
           count(*) AS frequency, coalesce(sum(amount), 0)::DECIMAL(20,2) AS monetary
    FROM generate_series(DATE '2024-02-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS days (day)
    JOIN txns ON txn_date < day
    WHERE customer_id IS NOT NULL
    GROUP BY day, customer_id
)
SELECT cohort AS snapshot_date, * EXCLUDE (cohort) FROM $quantile_scores
