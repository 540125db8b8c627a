WITH buyers AS (
    SELECT features.*, city AS cohort
    FROM $rfm_features AS features LEFT JOIN customers USING (customer_id)
)
SELECT customer_id, cohort AS city, r_score, f_score, m_score, rfm_total, rfm_segment
FROM $quantile_scores
