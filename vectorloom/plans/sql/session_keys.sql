SELECT user_id, max(device_type) AS agg_device_first, count(*) AS count FROM web_sessions GROUP BY user_id
