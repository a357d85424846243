WITH by_channel AS (
    SELECT period, active_users, unnest([1, 2, NULL]::BIGINT[]) AS channel_key FROM {{mart_users_periods}}
),
selections AS (
    SELECT *, unnest(list_append((SELECT coalesce(list(province_key), []) FROM province_keys), NULL)) AS province_key
    FROM by_channel
),
named AS (
    SELECT s.*, coalesce(channel, 'Todos los canales') AS channel,
           if(s.province_key IS NULL, 'Todas las provincias', province) AS province
    FROM selections s LEFT JOIN channels USING (channel_key) LEFT JOIN province_keys USING (province_key)
),
sums AS (
    SELECT coalesce(month, 'Todo el período') AS period, channel_key, province_key, count(*) AS orders,
           sum(total_amount) AS gross, sum(total_amount - shipping_fee) AS ex_shipping, sum(subtotal) AS net
    FROM valid_orders GROUP BY CUBE (month, channel_key, province_key)
    HAVING grouping(province_key) = 1 OR province_key IS NOT NULL
)
SELECT s.period, s.channel_key, s.province_key, coalesce(m.orders, 0) AS orders,
       coalesce(gross, 0)::DECIMAL(22, 2) AS sales_gross, coalesce(ex_shipping, 0)::DECIMAL(22, 2) AS sales_ex_shipping,
       coalesce(net, 0)::DECIMAL(22, 2) AS sales_net, t.avg_ticket, s.active_users, n.nps
FROM named s
LEFT JOIN sums m ON m.period = s.period AND m.channel_key IS NOT DISTINCT FROM s.channel_key
                AND m.province_key IS NOT DISTINCT FROM s.province_key
LEFT JOIN {{mart_ticket_periods}} t ON t.period = s.period AND t.channel = s.channel AND t.province = s.province
LEFT JOIN {{mart_nps_periods}} n ON n.period = s.period AND n.channel = s.channel
