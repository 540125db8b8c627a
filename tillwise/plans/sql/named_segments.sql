-- Adds the total and the segment of the quantile rule to the enclosing statement's `scores`.
SELECT *, r_score + f_score + m_score AS rfm_total,
       ['Lost', 'At Risk', 'Potential', 'Loyal', 'Champion'][
           1 + len([floor FOR floor IN [6, 8, 11, 13] IF r_score + f_score + m_score >= floor])
       ] AS rfm_segment
FROM scores
