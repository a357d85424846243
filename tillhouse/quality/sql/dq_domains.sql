SELECT 'domain:customer_account.status' AS rule, customer_id AS row_id, status AS value
FROM customers WHERE (status IN ('A', 'I')) IS NOT TRUE
UNION ALL SELECT 'domain:product.status', product_id, status FROM product WHERE (status IN ('A', 'I')) IS NOT TRUE
UNION ALL SELECT 'domain:sales_order.status', order_id, status FROM all_orders
          WHERE (status IN ('CREATED', 'PAID', 'CANCELLED', 'FULFILLED', 'REFUNDED')) IS NOT TRUE
UNION ALL SELECT 'domain:sales_order.currency_code', order_id, currency_code
          FROM all_orders WHERE currency_code IS DISTINCT FROM 'ARS'
UNION ALL SELECT 'domain:address.country_code', address_id, country_code
          FROM addresses WHERE country_code IS DISTINCT FROM 'AR'
UNION ALL SELECT 'domain:payment.method', payment_id, method FROM all_payments
          WHERE (method IN ('CASH', 'CARD', 'TRANSFER', 'GATEWAY')) IS NOT TRUE
UNION ALL SELECT 'domain:payment.status', payment_id, status FROM all_payments
          WHERE (status IN ('PENDING', 'PAID', 'FAILED', 'REFUNDED')) IS NOT TRUE
UNION ALL SELECT 'domain:shipment.status', shipment_id, status FROM all_shipments
          WHERE (status IN ('READY', 'SHIPPED', 'DELIVERED', 'CANCELLED')) IS NOT TRUE
UNION ALL SELECT 'score_range', nps_id, score::VARCHAR FROM all_responses WHERE (score BETWEEN 0 AND 10) IS NOT TRUE
UNION ALL SELECT 'positive_quantity', order_item_id, quantity::VARCHAR FROM all_lines WHERE (quantity > 0) IS NOT TRUE
UNION ALL SELECT 'ascii_email', customer_id, email FROM customers WHERE strlen(email) > length(email)
