SELECT (row_number() OVER (ORDER BY sales DESC, province NULLS LAST, province_key NULLS LAST))::INTEGER AS position, *
FROM (
    SELECT province_key, if(province_key IS NULL, 'Sin provincia', province) AS province,
           coalesce(sum(total_amount - shipping_fee), 0)::DECIMAL(22, 2) AS sales
    FROM valid_orders WHERE month = '2025-01' GROUP BY ALL
)
