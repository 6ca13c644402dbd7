SELECT p.id, p.country_destination, r.agg_device_first, r.count
FROM user_profiles p
LEFT JOIN (
    SELECT user_id, max(device_type) AS agg_device_first, count(*) AS count FROM web_sessions GROUP BY user_id
) r ON p.id = r.user_id
