WITH paired AS (SELECT p.*, channel_id, order_date, total_amount FROM all_payments p JOIN all_orders USING (order_id))
SELECT 'payment_fields' AS rule, payment_id FROM all_payments
WHERE (paid_at IS NOT NULL) <> ((status IN ('PAID', 'REFUNDED')) IS TRUE)
   OR (transaction_ref <> '' AND paid_at IS NULL)
   OR (paid_at IS NOT NULL AND coalesce(transaction_ref, '') = '' AND method IS DISTINCT FROM 'CASH')
UNION ALL SELECT 'payment_amount', payment_id FROM paired WHERE amount <> total_amount
UNION ALL SELECT 'payment_method', payment_id FROM paired
          WHERE (channel_id = 1 AND (method IN ('CARD', 'GATEWAY')) IS NOT TRUE)
             OR (channel_id = 2 AND (method IN ('CASH', 'CARD', 'TRANSFER')) IS NOT TRUE)
UNION ALL SELECT 'paid_after_order', payment_id FROM paired WHERE paid_at < order_date
UNION ALL SELECT 'store_payment_delay', payment_id
          FROM paired WHERE channel_id = 2 AND paid_at > order_date + INTERVAL 300 SECOND
