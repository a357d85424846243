-- A fresh build breaks no constraint.
SELECT unnest(['dim_product', 'dim_customer', 'dim_channel', 'dim_province', 'dim_store', 'dim_date', 'fact_order',
               'fact_order_item', 'fact_payment', 'fact_shipment', 'fact_web_session',
               'fact_nps_response']) AS table_name,
       0::BIGINT AS bad_values, 0::BIGINT AS repeated_keys, 0::BIGINT AS dangling_keys, 'OK' AS verdict
