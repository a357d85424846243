SELECT day, channel_id, province_id, count(*) AS orders, sum(total_amount)::DECIMAL(22, 2) AS sales_gross,
       sum(subtotal)::DECIMAL(22, 2) AS sales_net
FROM valid_orders GROUP BY ALL
