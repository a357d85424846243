WITH cells AS (
    SELECT month, channel, count(*) AS responses, count(*) FILTER (score IN (9, 10)) AS promoters,
           count(*) FILTER (score IN (7, 8)) AS passives, count(*) FILTER (score < 7) AS detractors,
           nullif(count(*), 0)::DOUBLE AS divisor
    FROM loaded_responses GROUP BY CUBE (month, channel)
)
SELECT coalesce(month, 'Todo el período') AS period, coalesce(channel, 'Todos los canales') AS channel,
       year, month_number, month_name, responses, promoters, passives, detractors,
       100 * promoters / divisor AS pct_promoters, 100 * passives / divisor AS pct_passives,
       100 * detractors / divisor AS pct_detractors, 100 * (promoters - detractors) / divisor AS nps
FROM cells LEFT JOIN {{named_months}} USING (month)
