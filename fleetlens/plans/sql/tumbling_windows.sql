SELECT id, lastupdate, delay, floor(lastupdate / 10000)::BIGINT * 10000 AS window_start
FROM {{active_vehicles}}
WHERE lastupdate IS NOT NULL
