WITH RECURSIVE uses AS (
    SELECT DISTINCT * FROM (SELECT customer_id, unnest([billing_address_id, shipping_address_id])
           AS address_id FROM sales_order)
    ANTI JOIN store USING (address_id)
),
links AS (SELECT DISTINCT a.customer_id, b.customer_id AS other FROM uses a JOIN uses b USING (address_id)),
reached(customer_id, origin) AS (
    SELECT DISTINCT customer_id, customer_id FROM sales_order WHERE customer_id IS NOT NULL
    UNION SELECT other, origin FROM reached JOIN links USING (customer_id) WHERE origin < other
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY customer_id
