SELECT id, lineid, lastupdate, delay, (floor(lastupdate / 10000)::BIGINT - unnest(range(18))) * 10000 AS window_start
FROM {{active_vehicles}}
WHERE lastupdate IS NOT NULL AND delay > 0
