SELECT rfm_segment,
       sum(if(category = 'Grocery', spend, 0))::DECIMAL(20,2) AS grocery,
       sum(if(category = 'Apparel', spend, 0))::DECIMAL(20,2) AS apparel,
       sum(if(category = 'Electronics', spend, 0))::DECIMAL(20,2) AS electronics,
       sum(if(category = 'Home', spend, 0))::DECIMAL(20,2) AS home,
       sum(if(category = 'Beauty', spend, 0))::DECIMAL(20,2) AS beauty,
       sum(if(category = 'Sports', spend, 0))::DECIMAL(20,2) AS sports,
       sum(if(category = 'Books', spend, 0))::DECIMAL(20,2) AS books,
       sum(if(category = 'Toys', spend, 0))::DECIMAL(20,2) AS toys,
       (coalesce(sum(spend), 0) - grocery - apparel - electronics - home - beauty - sports - books
           - toys)::DECIMAL(20,2) AS other_spend
FROM $segment_totals LEFT JOIN $category_spend_share USING (rfm_segment)
GROUP BY rfm_segment
