-- Terms that the plain SQL statements share.
WITH
customers AS (SELECT DISTINCT * FROM customer_account),
addresses AS (SELECT DISTINCT * FROM address),
all_orders AS (SELECT DISTINCT * FROM sales_order),
all_lines AS (SELECT DISTINCT * FROM sales_order_item),
all_payments AS (SELECT DISTINCT * FROM payment),
all_shipments AS (SELECT DISTINCT * FROM shipment),
all_sessions AS (SELECT DISTINCT * FROM web_session),
all_responses AS (SELECT DISTINCT * FROM nps_response),

calendar AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS day, strftime(d, '%Y-%m') AS month
    FROM generate_series(DATE '2024-01-01', DATE '2025-09-30', INTERVAL 1 DAY) AS days(d)
),
channels AS (
    SELECT * FROM (VALUES (1, 1::BIGINT, 'ONLINE'), (2, 2::BIGINT, 'OFFLINE')) AS c(channel_id, channel_key, channel)
),
customer_keys AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key FROM customers),
product_keys AS (
    SELECT product_id, name AS product, row_number() OVER (ORDER BY product_id) AS product_key FROM product
),
store_keys AS (SELECT store_id, row_number() OVER (ORDER BY store_id) AS store_key FROM store),
province_keys AS (
    SELECT province_id, name AS province, row_number() OVER (ORDER BY province_id) AS province_key FROM province
),

loaded_orders AS (
    SELECT o.*, d.date_key, d.day, d.month, ch.channel_key, ch.channel, c.customer_key, s.store_key,
           p.province_id, p.province_key, p.province
    FROM all_orders o
    JOIN calendar d ON d.day = CAST(o.order_date AS DATE)
    JOIN channels ch ON ch.channel_id = o.channel_id
    LEFT JOIN customer_keys c ON c.customer_id = o.customer_id
    LEFT JOIN store_keys s ON s.store_id = o.store_id
    LEFT JOIN addresses a ON a.address_id = o.shipping_address_id
    LEFT JOIN province_keys p ON p.province_id = a.province_id
),
valid_orders AS (SELECT * FROM loaded_orders WHERE status IN ('PAID', 'FULFILLED')),
loaded_lines AS (
    SELECT l.*, p.product_key, p.product, o.customer_key, o.channel_key, o.date_key, o.day, o.store_key,
           o.province_key, o.status AS order_status
    FROM all_lines l
    JOIN loaded_orders o ON o.order_id = l.order_id
    JOIN product_keys p ON p.product_id = l.product_id
    WHERE l.quantity > 0 AND l.unit_price IS NOT NULL AND l.discount_amount IS NOT NULL AND l.line_total IS NOT NULL
),
valid_lines AS (SELECT * FROM loaded_lines WHERE order_status IN ('PAID', 'FULFILLED')),
loaded_sessions AS (
    SELECT s.*, d.date_key, d.day, d.month, c.customer_key
    FROM all_sessions s
    JOIN calendar d ON d.day = CAST(s.started_at AS DATE)
    LEFT JOIN customer_keys c ON c.customer_id = s.customer_id
),
loaded_responses AS (
    SELECT r.*, d.date_key, d.day, d.month, ch.channel_key, ch.channel, c.customer_key
    FROM all_responses r
    JOIN calendar d ON d.day = CAST(r.responded_at AS DATE)
    JOIN channels ch ON ch.channel_id = r.channel_id
    LEFT JOIN customer_keys c ON c.customer_id = r.customer_id
    WHERE r.score BETWEEN 0 AND 10
),

first_payments AS (
    SELECT * FROM all_payments QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY payment_id) = 1
),
first_shipments AS (
    SELECT * FROM all_shipments QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY shipment_id) = 1
),
order_timelines AS (
    SELECT o.*,
           (SELECT min(paid_at) FROM payment p WHERE p.order_id = o.order_id) AS paid_at,
           (SELECT min(shipped_at) FROM shipment s WHERE s.order_id = o.order_id) AS shipped_at,
           (SELECT min(delivered_at) FROM shipment s WHERE s.order_id = o.order_id) AS delivered_at,
           EXISTS (SELECT 1 FROM shipment s WHERE s.order_id = o.order_id) AS ships,
           EXISTS (SELECT 1 FROM store s WHERE s.store_id = o.store_id AND s.address_id = o.shipping_address_id)
               AS counter_sale
    FROM all_orders o
),
tariffs AS (
    SELECT address_id, CASE WHEN province_id = 1 THEN 1200 WHEN province_id IN (2, 3) THEN 1500 ELSE 1800 END AS tariff
    FROM addresses WHERE province_id IS NOT NULL
),
holidays AS (
    SELECT CAST(unnest(['2024-01-01', '2024-05-01', '2024-12-25', '2025-01-01', '2025-05-01', '2025-12-25']) AS DATE)
           AS day
)
