SELECT 'address_single_owner' AS rule, address_id, count(DISTINCT customer_id) AS customers
FROM (SELECT customer_id, unnest([billing_address_id, shipping_address_id]) AS address_id FROM sales_order)
WHERE address_id > 1000 GROUP BY address_id HAVING count(DISTINCT customer_id) > 1
