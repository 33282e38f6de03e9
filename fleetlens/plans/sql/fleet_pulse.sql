SELECT floor(lastupdate / 10000)::BIGINT * 10000 AS window_start, count(*) AS reports, count(DISTINCT id) AS vehicles,
       count(DISTINCT id) FILTER (delay > 0) AS delayed_vehicles,
       count(DISTINCT id) FILTER (laststopid = finalstopid) AS at_final_stop
FROM {{active_vehicles}}
WHERE lastupdate IS NOT NULL
GROUP BY ALL
