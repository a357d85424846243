SELECT coalesce(o.month, 'Todo el período') AS period, coalesce(o.channel, 'Todos los canales') AS channel,
       if(grouping(o.province) = 1, 'Todas las provincias', o.province) AS province,
       nullif(count(*), 0) AS orders, sum(total_amount)::DECIMAL(22, 2) AS sales,
       sum(total_amount)::DOUBLE / count(*) AS avg_ticket
FROM valid_orders o GROUP BY CUBE (o.month, o.channel, o.province)
