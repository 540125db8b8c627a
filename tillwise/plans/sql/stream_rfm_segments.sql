WITH limits AS (
    SELECT max(recency) FILTER (6 - r_score <= bucket) AS r_limit,
           max(frequency) FILTER (f_score <= bucket) AS f_limit,
           max(monetary) FILTER (m_score <= bucket) AS m_limit
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS bucket FROM $rfm_segments_quantile)
    GROUP BY bucket
), scores AS (
    SELECT *,
           (SELECT 5 - count(*) FROM limits WHERE r_limit < recency)::INT AS r_score,
           (SELECT 1 + count(*) FROM limits WHERE f_limit < frequency)::INT AS f_score,
           (SELECT 1 + count(*) FROM limits WHERE m_limit < monetary)::INT AS m_score
    FROM $measures_after_feed SEMI JOIN $new_purchases USING (customer_id)
)
SELECT * FROM $named_segments
