WITH top_user AS (
    SELECT user_id FROM web_sessions WHERE user_id IS NOT NULL
    GROUP BY user_id ORDER BY count(*) DESC, user_id ASC LIMIT 1
)
SELECT w.* FROM web_sessions w JOIN top_user t ON w.user_id = t.user_id
