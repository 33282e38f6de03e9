SELECT floor(lat * 200)::BIGINT AS cell_y, floor(lng * 200)::BIGINT AS cell_x,
       hour(epoch_ms(lastupdate))::INTEGER AS hour_of_day, count(*) AS reports, count(DISTINCT id) AS vehicles,
       count(*) FILTER (delay > 0) AS delayed_reports, avg(delay) AS mean_delay, max(delay) AS max_delay
FROM {{located_active_reports}}
WHERE lastupdate IS NOT NULL AND delay IS NOT NULL
GROUP BY ALL
