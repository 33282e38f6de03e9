WITH track AS (
    SELECT id, lastupdate, lat, lng, abs(lat) <= 90 AND abs(lng) <= 180 AND NOT (lat = 0 AND lng = 0) AS is_valid
    FROM {{timed_active_reports}}
    WHERE lat IS NOT NULL AND lng IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, lastupdate ORDER BY received_at DESC) = 1
), steps AS (
    SELECT *, {{great_circle_m}} > 200 + 40 * (step_ms / 1000) AS jumps
    FROM (
        SELECT *, lag(lat) OVER w AS other_lat, lag(lng) OVER w AS other_lng,
               lastupdate - lag(lastupdate) OVER w AS step_ms
        FROM track WHERE is_valid WINDOW w AS (PARTITION BY id ORDER BY lastupdate)
    )
)
SELECT id, lastupdate, lat, lng, 'invalid' AS reason FROM track WHERE NOT is_valid
UNION ALL
SELECT id, lastupdate, lat, lng, 'spike' FROM steps
QUALIFY jumps AND lead(jumps) OVER (PARTITION BY id ORDER BY lastupdate)
