SELECT unnest(['recency', 'frequency', 'monetary']) AS measure,
       unnest([avg(recency), avg(frequency), avg(monetary)]) AS mean_value,
       unnest([median(recency), median(frequency), median(monetary::DOUBLE)]) AS median_value
FROM $rfm_features
