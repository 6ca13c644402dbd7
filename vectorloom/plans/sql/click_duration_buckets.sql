SELECT user_id, secs_elapsed,
       CASE
           WHEN secs_elapsed IS NULL THEN NULL
           WHEN secs_elapsed < 0.1 THEN 0.0::DOUBLE
           WHEN secs_elapsed < 60 THEN 1.0::DOUBLE
           WHEN secs_elapsed < 300 THEN 2.0::DOUBLE
           WHEN secs_elapsed < 600 THEN 3.0::DOUBLE
           WHEN secs_elapsed < 1800 THEN 4.0::DOUBLE
           WHEN secs_elapsed < 3600 THEN 5.0::DOUBLE
           WHEN secs_elapsed < 18000 THEN 6.0::DOUBLE
           WHEN secs_elapsed < 36000 THEN 7.0::DOUBLE
           WHEN secs_elapsed < 864000 THEN 8.0::DOUBLE
           WHEN secs_elapsed < 6048000 THEN 9.0::DOUBLE
           ELSE 10.0::DOUBLE
       END AS bucket
FROM web_sessions
