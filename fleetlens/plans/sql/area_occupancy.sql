SELECT area_id, floor(lastupdate / 3600000)::BIGINT * 3600000 AS hour_start, area_name, count(*) AS reports,
       count(DISTINCT id) AS vehicles, avg(delay) AS mean_delay, max(delay) AS max_delay
FROM {{active_vehicles}} JOIN watch_areas ON lat BETWEEN lat_min AND lat_max AND lng BETWEEN lng_min AND lng_max
WHERE lastupdate IS NOT NULL
GROUP BY ALL
