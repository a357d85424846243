WITH purchases AS (
    SELECT customer_id, day, total_amount, date_trunc('month', min(day) OVER (PARTITION BY customer_id)) AS joined
    FROM valid_orders WHERE customer_key IS NOT NULL
),
sizes AS (SELECT joined, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY joined)
SELECT strftime(joined, '%Y-%m') AS cohort, date_diff('month', joined, day)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS customers, cohort_size, count(DISTINCT customer_id) / cohort_size AS retention,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS sales
FROM purchases JOIN sizes USING (joined) GROUP BY cohort, months_since, cohort_size
