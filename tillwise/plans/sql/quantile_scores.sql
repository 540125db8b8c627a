-- Scores the enclosing statement's `buyers` by the quantile rule, within each `cohort`.
WITH ranked AS (
    SELECT *, greatest(count(*) OVER (PARTITION BY cohort) - 1, 1) AS span,
           row_number() OVER (PARTITION BY cohort ORDER BY recency, customer_id) - 1 AS r,
           row_number() OVER (PARTITION BY cohort ORDER BY frequency, customer_id) - 1 AS f,
           row_number() OVER (PARTITION BY cohort ORDER BY monetary, customer_id) - 1 AS m
    FROM buyers
), scores AS (
    SELECT cohort, customer_id, recency, frequency, monetary,
           6 - greatest(ceil(5 * r / span), 1)::INT AS r_score,
           greatest(ceil(5 * f / span), 1)::INT AS f_score,
           greatest(ceil(5 * m / span), 1)::INT AS m_score
    FROM ranked
)
SELECT * FROM $named_segments
