SELECT (row_number() OVER (ORDER BY sales DESC, product, product_key))::INTEGER AS position, *
FROM (SELECT product_key, product, sum(line_total)::DECIMAL(22, 2) AS sales FROM valid_lines
    WHERE channel_key = 2 GROUP BY ALL)
