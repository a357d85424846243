SELECT 'inactive_customers' AS rule, customer_id, max(order_date) AS last_order_at
FROM customers c JOIN sales_order USING (customer_id)
WHERE c.status = 'I' GROUP BY customer_id HAVING max(order_date) > TIMESTAMP '2025-07-02 23:59:59'
