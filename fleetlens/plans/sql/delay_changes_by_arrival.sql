SELECT id, lineid, row_number() OVER w AS seq, count(*) OVER (PARTITION BY id) AS reports,
       lag(delay) OVER w - delay AS improvement, lag(delay) OVER w AS previous_delay, delay AS current_delay, lastupdate
FROM {{active_vehicles}}
WHERE id IS NOT NULL AND lastupdate IS NOT NULL AND delay IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY lastupdate, received_at)
