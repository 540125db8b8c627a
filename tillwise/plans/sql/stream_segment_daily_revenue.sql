SELECT make_timestamp(epoch_us(booked_at))::DATE AS booked_date,
       coalesce(scored.rfm_segment, if(customer_id IS NULL, 'Anonymous', 'New')) AS rfm_segment,
       count(*) AS transactions, coalesce(sum(amount), 0)::DECIMAL(20,2) AS revenue
FROM $new_purchases LEFT JOIN $rfm_segments_quantile AS scored USING (customer_id)
GROUP BY ALL
