SELECT device_type, count(DISTINCT user_id) AS users FROM web_sessions GROUP BY device_type
