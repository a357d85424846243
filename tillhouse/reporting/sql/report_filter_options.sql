SELECT DISTINCT 'period' AS filter_name, month AS value, month AS label FROM loaded_sessions
UNION ALL SELECT 'channel', channel_key::VARCHAR, channel FROM channels
UNION ALL SELECT 'province', province_key::VARCHAR, province FROM province_keys
UNION ALL SELECT 'product', product_key::VARCHAR, product FROM product_keys
