SELECT customer_id,
       NOT bool_or(order_date > '2025-06-02 23:59:59' AND order_date <= '2025-09-30 23:59:59') AS dormant
FROM sales_order SEMI JOIN customers USING (customer_id)
GROUP BY customer_id HAVING min(order_date) <= '2025-06-02 23:59:59'
