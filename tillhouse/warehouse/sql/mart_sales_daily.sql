SELECT date_key, channel_key, province_key, count(*) AS orders, sum(total_amount)::DECIMAL(22, 2) AS sales_gross,
       sum(total_amount - shipping_fee)::DECIMAL(22, 2) AS sales_ex_shipping, sum(subtotal)::DECIMAL(22, 2) AS sales_net
FROM valid_orders GROUP BY ALL
