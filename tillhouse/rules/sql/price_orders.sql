WITH terms AS (
    SELECT order_id, shipping_address_id, counter_sale, if(channel_id = 1, order_date::DATE, NULL) AS d,
           d BETWEEN '2024-05-13' AND '2024-05-15' OR d BETWEEN '2025-05-12' AND '2025-05-14' AS hot_sale,
           d BETWEEN '2024-11-04' AND '2024-11-06' AS cyber_monday,
           d BETWEEN '2024-11-29' AND '2024-12-01' AS black_friday
    FROM order_timelines
),
lines AS (
    SELECT order_id, quantity * list_price::DECIMAL(24, 2) AS gross,
           CASE WHEN hot_sale THEN round(gross * 0.20, 2) WHEN cyber_monday OR black_friday THEN round(gross * 0.15, 2)
                ELSE coalesce(discount_amount, 0) END AS off
    FROM all_lines JOIN product USING (product_id) JOIN terms USING (order_id)
    WHERE quantity > 0 AND list_price IS NOT NULL
),
baskets AS (
    SELECT order_id, sum(off)::DECIMAL(22, 2) AS discount, sum(gross - off)::DECIMAL(22, 2) AS subtotal
    FROM lines GROUP BY ALL
)
SELECT order_id, discount, subtotal, round(subtotal * 0.21, 2)::DECIMAL(22, 2) AS tax_amount,
       if(subtotal >= 45000 OR counter_sale OR hot_sale OR cyber_monday, 0, tariff)::DECIMAL(12, 2) AS shipping_fee,
       (subtotal + tax_amount + shipping_fee)::DECIMAL(22, 2) AS total_amount
FROM baskets JOIN terms USING (order_id) LEFT JOIN tariffs ON address_id = shipping_address_id
