WITH sold AS (SELECT *, strftime(order_date, '%Y-%m') AS month FROM all_orders WHERE status IN ('PAID', 'FULFILLED')),
sales AS (SELECT month, count(*) AS orders, coalesce(sum(total_amount), 0)::DOUBLE AS amount FROM sold GROUP BY month),
users AS (
    SELECT strftime(started_at, '%Y-%m') AS month, count(DISTINCT customer_id) AS identified,
           count(*) - count(customer_id) AS anonymous
    FROM all_sessions GROUP BY ALL
),
scores AS (
    SELECT strftime(responded_at, '%Y-%m') AS month,
           avg(CASE WHEN score > 8 THEN 100 WHEN score < 7 THEN -100 ELSE 0 END) AS nps
    FROM all_responses WHERE score IS NOT NULL GROUP BY ALL
),
best AS (
    SELECT month, name
    FROM all_lines JOIN sold USING (order_id) JOIN product USING (product_id)
    WHERE line_total IS NOT NULL GROUP BY month, name
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY sum(line_total) DESC, name) = 1
)
SELECT month, coalesce(orders, 0) AS orders, coalesce(amount / 1000000, 0) AS sales_millions,
       coalesce(amount / orders / 1000, 0) AS ticket_thousands, coalesce(identified, 0) AS identified,
       coalesce(anonymous, 0) AS anonymous, coalesce(nps, 0) AS nps, coalesce(name, '-') AS top_product
FROM sales FULL JOIN scores USING (month) LEFT JOIN users USING (month) LEFT JOIN best USING (month)
WHERE month IS NOT NULL
