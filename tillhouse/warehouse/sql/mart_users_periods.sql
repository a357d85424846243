WITH cells AS (
    SELECT month, count(DISTINCT customer_key) AS identified, count(*) - count(customer_key) AS anonymous
    FROM loaded_sessions GROUP BY ROLLUP (month)
)
SELECT coalesce(month, 'Todo el período') AS period, year, month_number, month_name, identified, anonymous,
       identified + anonymous AS active_users
FROM cells LEFT JOIN {{named_months}} USING (month)
