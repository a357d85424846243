SELECT rule, coalesce(value, '') AS value, count(*) AS occurrences
FROM (
    SELECT 'pk:province' AS rule, province_id::VARCHAR AS value FROM province
    UNION ALL SELECT 'pk:product_category', category_id::VARCHAR FROM product_category
    UNION ALL SELECT 'pk:product', product_id::VARCHAR FROM product
    UNION ALL SELECT 'pk:store', store_id::VARCHAR FROM store
    UNION ALL SELECT 'pk:customer_account', customer_id::VARCHAR FROM customer_account
    UNION ALL SELECT 'pk:address', address_id::VARCHAR FROM address
    UNION ALL SELECT 'pk:sales_order', order_id::VARCHAR FROM sales_order
    UNION ALL SELECT 'pk:sales_order_item', order_item_id::VARCHAR FROM sales_order_item
    UNION ALL SELECT 'pk:payment', payment_id::VARCHAR FROM payment
    UNION ALL SELECT 'pk:shipment', shipment_id::VARCHAR FROM shipment
    UNION ALL SELECT 'pk:web_session', session_id::VARCHAR FROM web_session
    UNION ALL SELECT 'pk:nps_response', nps_id::VARCHAR FROM nps_response
    UNION ALL SELECT 'unique:customer_account.email', email FROM customer_account
    UNION ALL SELECT 'unique:product.sku', sku FROM product
    UNION ALL SELECT 'unique:province.code', code FROM province
)
GROUP BY ALL HAVING count(*) > 1
