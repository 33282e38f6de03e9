SELECT window_start, window_start + 180000 AS window_end, min(delay) AS min_delay, max(delay) AS max_delay,
       count(*) AS elements_len
FROM {{windowed_delayed_reports}}
GROUP BY window_start
