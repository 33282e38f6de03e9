SELECT id, row_number() OVER w AS seq, lastupdate, lastupdate - lag(lastupdate) OVER w AS gap_ms,
       lag(delay) OVER w AS previous_delay, delay AS current_delay, lag(delay) OVER w - delay AS improvement
FROM {{active_vehicles}}
WHERE id IS NOT NULL AND lastupdate IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY lastupdate, received_at)
QUALIFY seq > 1
