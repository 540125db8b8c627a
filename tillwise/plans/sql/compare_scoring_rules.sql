SELECT quantile.rfm_segment AS quantile_segment, tile.rfm_segment AS ntile_segment,
       band AS corrected_segment, count(*) AS customers,
       sum(quantile.monetary)::DECIMAL(20,2) AS revenue
FROM $rfm_segments_quantile AS quantile
JOIN $rfm_segments_ntile AS tile USING (customer_id)
JOIN $tile_bands ON 6 - tile.r_score + tile.f_score + tile.m_score BETWEEN lowest AND highest
GROUP BY ALL
