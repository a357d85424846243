SELECT nps_id, customer_key, channel_key, date_key, score, comment, responded_at FROM loaded_responses
