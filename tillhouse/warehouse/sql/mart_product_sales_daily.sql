SELECT date_key, product_key, channel_key, province_key, sum(quantity)::BIGINT AS units,
       sum(line_total)::DECIMAL(22, 2) AS sales
FROM valid_lines GROUP BY ALL
