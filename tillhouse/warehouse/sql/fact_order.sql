SELECT order_id, customer_key, channel_key, date_key, store_key, province_key, status, currency_code, subtotal,
       tax_amount, shipping_fee, total_amount, total_amount - shipping_fee AS amount_with_tax_without_shipping
FROM loaded_orders
