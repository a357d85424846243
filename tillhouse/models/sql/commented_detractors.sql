SELECT nps_id, score < 7 AS detractor
FROM all_responses
WHERE score BETWEEN 0 AND 10 AND comment <> '' AND responded_at::DATE BETWEEN '2025-06-01' AND '2025-09-30'
