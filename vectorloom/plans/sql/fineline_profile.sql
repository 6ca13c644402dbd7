SELECT count(fineline_number) AS count,
       avg(fineline_number) AS mean,
       stddev_samp(fineline_number) AS stddev_samp,
       stddev_pop(fineline_number) AS stddev_pop,
       min(fineline_number) AS min,
       max(fineline_number) AS max
FROM trip_lines
