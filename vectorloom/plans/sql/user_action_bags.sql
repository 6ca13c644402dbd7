WITH tokens AS (
    SELECT user_id,
           '_' || replace(action, ',', '')
           || '_' || coalesce(replace(action_type, ',', ''), '')
           || '_' || coalesce(replace(action_detail, ',', ''), '') AS token
    FROM web_sessions
    WHERE action IS NOT NULL
), words AS (
    SELECT user_id, unnest(string_split(token, ' ')) AS word FROM tokens
), bags AS (
    SELECT user_id, string_agg(word, ' ' ORDER BY word) AS bag FROM words WHERE word <> '' GROUP BY user_id
)
SELECT u.user_id, coalesce(b.bag, '') AS bag
FROM (SELECT DISTINCT user_id FROM web_sessions) u
LEFT JOIN bags b ON u.user_id IS NOT DISTINCT FROM b.user_id
