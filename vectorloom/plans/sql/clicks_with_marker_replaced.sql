SELECT user_id,
       CASE WHEN action = '-unknown-' THEN '-1' ELSE action END AS action,
       CASE WHEN action_type = '-unknown-' THEN '-1' ELSE action_type END AS action_type,
       CASE WHEN action_detail = '-unknown-' THEN '-1' ELSE action_detail END AS action_detail,
       device_type, secs_elapsed
FROM web_sessions
