SELECT grain, if(grain = 'all', DATE '2024-01-01', date_trunc(nullif(grain, 'all'), day)::DATE) AS period_start,
       count(DISTINCT customer_key) AS identified, count(*) - count(customer_key) AS anonymous
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'all']) AS grain FROM loaded_sessions)
GROUP BY ALL
