SELECT *
FROM (
    SELECT 'fk:address.province_id' AS rule, address_id AS row_id, province_id AS value
    FROM addresses ANTI JOIN province USING (province_id)
    UNION ALL SELECT 'fk:store.address_id', store_id, address_id FROM store ANTI JOIN address USING (address_id)
    UNION ALL SELECT 'fk:product.category_id', product_id, category_id
              FROM product ANTI JOIN product_category USING (category_id)
    UNION ALL SELECT 'fk:product_category.parent_id', c.category_id, c.parent_id
              FROM product_category c ANTI JOIN product_category p ON p.category_id = c.parent_id
    UNION ALL SELECT 'fk:sales_order.billing_address_id', order_id, billing_address_id
              FROM all_orders ANTI JOIN address ON address_id = billing_address_id
    UNION ALL SELECT 'fk:sales_order.shipping_address_id', order_id, shipping_address_id
              FROM all_orders ANTI JOIN address ON address_id = shipping_address_id
    UNION ALL SELECT 'fk:sales_order.store_id', order_id, store_id FROM all_orders ANTI JOIN store USING (store_id)
    UNION ALL SELECT 'fk:sales_order.customer_id', order_id, customer_id
              FROM all_orders ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'fk:sales_order.channel_id', order_id, channel_id
              FROM all_orders ANTI JOIN channels USING (channel_id)
    UNION ALL SELECT 'fk:sales_order_item.product_id', order_item_id, product_id
              FROM all_lines ANTI JOIN product USING (product_id)
    UNION ALL SELECT 'fk:sales_order_item.order_id', order_item_id, order_id
              FROM all_lines ANTI JOIN sales_order USING (order_id)
    UNION ALL SELECT 'fk:payment.order_id', payment_id, order_id
              FROM all_payments ANTI JOIN sales_order USING (order_id)
    UNION ALL SELECT 'fk:shipment.order_id', shipment_id, order_id
              FROM all_shipments ANTI JOIN sales_order USING (order_id)
    UNION ALL SELECT 'fk:web_session.customer_id', session_id, customer_id
              FROM all_sessions ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'fk:nps_response.customer_id', nps_id, customer_id
              FROM all_responses ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'fk:nps_response.channel_id', nps_id, channel_id
              FROM all_responses ANTI JOIN channels USING (channel_id)
)
WHERE value IS NOT NULL
