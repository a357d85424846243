WITH RECURSIVE paths(category_id, ancestor, trail) AS (
    SELECT category_id, category_id, [category_id] FROM product_category
    UNION ALL
    SELECT paths.category_id, parent.category_id, list_append(trail, parent.category_id)
    FROM paths
    JOIN product_category child ON child.category_id = ancestor
    JOIN product_category parent ON parent.category_id = child.parent_id
    WHERE NOT list_contains(trail, parent.category_id)
),
roots AS (
    SELECT c.category_id AS root_id FROM product_category c ANTI JOIN product_category p ON p.category_id = c.parent_id
),
places AS (SELECT category_id, root_id, (len(trail) - 1)::INTEGER AS depth FROM paths JOIN roots ON root_id = ancestor),
own AS (SELECT category_id, sum(line_total) AS sales FROM valid_lines JOIN product USING (product_id) GROUP BY ALL),
subtrees AS (
    SELECT ancestor AS category_id, count(*) AS categories, sum(sales) AS below
    FROM paths LEFT JOIN own USING (category_id) GROUP BY ancestor
)
SELECT category_id, root_id, depth, categories, coalesce(sales, 0)::DECIMAL(22, 2) AS own_sales,
       coalesce(below, 0)::DECIMAL(22, 2) AS tree_sales
FROM subtrees LEFT JOIN places USING (category_id) LEFT JOIN own USING (category_id)
