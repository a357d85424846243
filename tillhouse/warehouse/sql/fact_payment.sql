SELECT payment_id, order_id, customer_key, channel_key, store_key,
       (SELECT date_key FROM calendar c WHERE c.day = CAST(paid_at AS DATE)) AS payment_date_key,
       method, p.status, amount, paid_at, transaction_ref
FROM all_payments p JOIN loaded_orders USING (order_id)
WHERE method IN ('CASH', 'CARD', 'TRANSFER', 'GATEWAY') AND p.status IN ('PENDING', 'PAID', 'FAILED', 'REFUNDED')
  AND amount IS NOT NULL
