WITH campaigns AS (
    SELECT campaign, start::DATE AS start, unnest(['ONLINE', 'OFFLINE']) AS channel
    FROM (VALUES ('hot_sale_2024', '2024-05-13'), ('cyber_monday_2024', '2024-11-04'),
                 ('black_friday_2024', '2024-11-29'), ('hot_sale_2025', '2025-05-12')) AS c(campaign, start)
),
matched AS (
    SELECT campaign, c.channel, day - start BETWEEN 0 AND 2 AS during, day - start BETWEEN -14 AND -12 AS baseline,
           total_amount,
           (SELECT sum(discount_amount) FROM all_lines l WHERE l.order_id = o.order_id) AS discount
    FROM campaigns c LEFT JOIN valid_orders o ON o.channel = c.channel AND day BETWEEN start - 14 AND start + 2
)
SELECT campaign, channel, count(*) FILTER (during) AS orders,
       coalesce(sum(total_amount) FILTER (during), 0)::DECIMAL(22, 2) AS sales,
       coalesce(sum(discount) FILTER (during), 0)::DECIMAL(22, 2) AS discounts,
       count(*) FILTER (baseline) AS base_orders,
       coalesce(sum(total_amount) FILTER (baseline), 0)::DECIMAL(22, 2) AS base_sales,
       coalesce(sum(discount) FILTER (baseline), 0)::DECIMAL(22, 2) AS base_discounts,
       sales::DOUBLE / nullif(base_sales, 0)::DOUBLE AS sales_lift
FROM matched GROUP BY campaign, channel
