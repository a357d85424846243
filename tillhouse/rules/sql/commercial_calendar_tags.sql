WITH dated AS (
    SELECT order_id, order_date::DATE AS d, strftime(order_date, '%m-%d') AS md,
           [month(order_date::DATE + n::INTEGER) FOR n IN range(11)
            IF dayname(order_date::DATE + n::INTEGER) = 'Sunday' AND day(order_date::DATE + n::INTEGER) BETWEEN 15
                AND 21
               AND (n <= 7 OR month(order_date::DATE + n::INTEGER) <> 8)] AS third_sunday_ahead
    FROM all_orders WHERE order_date IS NOT NULL
),
tagged AS (
    SELECT *,
           d BETWEEN '2024-05-13' AND '2024-05-15' OR d BETWEEN '2025-05-12' AND '2025-05-14' AS hot_sale,
           d BETWEEN '2024-11-04' AND '2024-11-06' AS cyber_monday,
           d BETWEEN '2024-11-29' AND '2024-12-01' AS black_friday,
           md BETWEEN '12-10' AND '12-24' AS festive,
           d BETWEEN '2024-07-01' AND '2024-08-31' AS carrier_delay
    FROM dated
)
SELECT order_id,
       concat_ws(',', if(hot_sale, 'hot_sale', NULL), if(cyber_monday, 'cyber_monday', NULL),
                 if(black_friday, 'black_friday', NULL), if(6 IN third_sunday_ahead, 'fathers_day', NULL),
                 if(10 IN third_sunday_ahead, 'mothers_day', NULL), if(8 IN third_sunday_ahead, 'childrens_day', NULL),
                 if(md BETWEEN '02-15' AND '03-10', 'back_to_school', NULL), if(festive, 'festive', NULL),
                 if(md >= '12-26', 'year_end', NULL),
                 if(dayname(d) = 'Tuesday' AND (day(d) BETWEEN 8 AND 14 OR day(d) BETWEEN 22
                     AND 28), 'newsletter', NULL),
                 if(carrier_delay, 'carrier_delay', NULL)) AS events,
       (CASE WHEN hot_sale THEN 0.20 WHEN cyber_monday OR black_friday THEN 0.15 ELSE 0 END)::DECIMAL(3, 2)
           AS promo_discount,
       hot_sale OR cyber_monday OR black_friday AS campaign,
       hot_sale OR cyber_monday AS free_shipping,
       CASE WHEN carrier_delay THEN 2 WHEN hot_sale OR cyber_monday OR festive THEN 1 ELSE 0 END AS extra_days_min,
       CASE WHEN carrier_delay THEN 5 WHEN hot_sale OR cyber_monday OR festive THEN 2 ELSE 0 END AS extra_days_max
FROM tagged
