SELECT row_number() OVER (ORDER BY p.product_id) AS product_key, p.product_id, p.sku, p.name,
       (SELECT name FROM product_category WHERE category_id = p.category_id) AS category,
       (SELECT parent.name FROM product_category child JOIN product_category parent
           ON parent.category_id = child.parent_id
        WHERE child.category_id = p.category_id) AS family,
       p.list_price
FROM product p
