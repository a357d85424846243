-- Both ratios are rounded in whole numbers of hundredths, where halves are exact.
WITH figures AS (
    SELECT (SELECT count(*) FROM valid_orders) AS orders,
           (SELECT sum(total_amount) FROM valid_orders)::DECIMAL(22, 2) AS sales,
           (SELECT count(DISTINCT customer_key) FROM loaded_sessions) AS identified,
           (SELECT count(*) FROM loaded_sessions WHERE customer_key IS NULL) AS anonymous,
           count(*) AS responses, count(*) FILTER (score > 8) AS promoters, count(*) FILTER (score < 7) AS detractors
    FROM loaded_responses
)
SELECT orders, sales,
       ((sign(sales) * (((200 * abs(sales))::HUGEINT + orders) // nullif(2 * orders, 0)))::DECIMAL(22, 0)
           * 0.01)::DECIMAL(22, 2) AS avg_ticket,
       identified, anonymous, identified + anonymous AS active_users, responses, promoters, detractors,
       sign(promoters - detractors)
           * ((20000 * abs(promoters - detractors) + responses) // nullif(2 * responses, 0)) / 100 AS nps
FROM figures
