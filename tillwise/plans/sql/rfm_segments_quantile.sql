WITH buyers AS (SELECT *, 0 AS cohort FROM $rfm_features)
SELECT * EXCLUDE (cohort) FROM $quantile_scores
