-- For each day on which something was paid or shipped, the business days after it: the 1st, the 2nd and so on.
SELECT start, day, row_number() OVER (PARTITION BY start ORDER BY day) AS nth
FROM (
    SELECT start, start + unnest(range(1, 31))::INTEGER AS day
    FROM (SELECT paid_at::DATE AS start FROM payment UNION SELECT shipped_at::DATE FROM shipment)
)
WHERE isodow(day) <= 5 AND day NOT IN (SELECT day FROM holidays)
