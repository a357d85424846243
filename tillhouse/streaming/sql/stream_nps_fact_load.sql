SELECT r.nps_id,
       CASE WHEN (r.channel_id IN (1, 2)) IS NOT TRUE THEN 'bad_channel'
            WHEN (r.responded_at::DATE BETWEEN '2024-01-01' AND '2025-09-30') IS NOT TRUE THEN 'bad_date'
            WHEN (r.score BETWEEN 0 AND 10) IS NOT TRUE THEN 'bad_score'
            ELSE 'loaded' END AS outcome,
       customer_key, channel_key, date_key, r.score
FROM all_responses r LEFT JOIN loaded_responses l ON l.nps_id = r.nps_id
