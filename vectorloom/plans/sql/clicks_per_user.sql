SELECT user_id, count(*) AS n FROM web_sessions GROUP BY user_id
