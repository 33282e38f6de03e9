SELECT id, (count(*) OVER (PARTITION BY id) - row_number() OVER w + 1)::INTEGER AS recency, row_number() OVER w AS seq,
       lastupdate, lat, lng, lineid, laststopid, delay
FROM {{active_vehicles}}
WHERE id IS NOT NULL AND lastupdate IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY lastupdate, received_at)
QUALIFY recency <= 10
