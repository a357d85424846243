SELECT coalesce(o.month, 'Todo el período') AS period, coalesce(o.channel, 'Todos los canales') AS channel,
       list(total_amount ORDER BY total_amount) AS totals
FROM valid_orders o WHERE total_amount IS NOT NULL GROUP BY CUBE (o.month, o.channel)
