SELECT rfm_segment, floor(recency / 7)::INT * 7 AS recency_from,
       floor(monetary / 1000)::BIGINT * 1000 AS monetary_from,
       count(*) AS customers, sum(monetary)::DECIMAL(20,2) AS revenue
FROM $rfm_segments_quantile
GROUP BY ALL
