SELECT measure, score, count(*) AS customers,
       min(value)::DECIMAL(20,2) AS min_value, max(value)::DECIMAL(20,2) AS max_value
FROM (
    SELECT unnest(['recency', 'frequency', 'monetary']) AS measure,
           unnest([r_score, f_score, m_score]) AS score,
           unnest([recency, frequency, monetary]) AS value
    FROM $rfm_segments_quantile
)
GROUP BY ALL
