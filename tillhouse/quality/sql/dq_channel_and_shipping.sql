SELECT 'store_matches_channel' AS rule, order_id FROM all_orders
WHERE (channel_id = 1 AND store_id IS NOT NULL) OR (channel_id IS DISTINCT FROM 1 AND store_id IS NULL)
UNION ALL SELECT 'counter_sale', order_id FROM order_timelines WHERE counter_sale AND (shipping_fee <> 0 OR ships)
UNION ALL SELECT 'online_not_to_store', order_id
          FROM all_orders SEMI JOIN store ON address_id = shipping_address_id WHERE channel_id = 1
UNION ALL SELECT 'shipping_fee', order_id FROM order_timelines LEFT JOIN tariffs ON address_id = shipping_address_id
          WHERE NOT counter_sale AND shipping_fee <> 0 AND (subtotal >= 45000 OR shipping_fee <> tariff)
