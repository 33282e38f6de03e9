WITH track AS (
    SELECT * FROM {{located_active_reports}}
    WHERE id IS NOT NULL AND lastupdate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, lastupdate ORDER BY received_at DESC) = 1
), steps AS (
    SELECT *, {{great_circle_m}} AS step_m, step_ms <= 300000 AND step_m / (step_ms / 1000) <= 40 AS accepted
    FROM (
        SELECT *, lag(lat) OVER w AS other_lat, lag(lng) OVER w AS other_lng,
               lastupdate - lag(lastupdate) OVER w AS step_ms
        FROM track WINDOW w AS (PARTITION BY id ORDER BY lastupdate)
    )
    WHERE step_ms IS NOT NULL
)
SELECT id, epoch_ms(lastupdate)::DATE AS event_date,
       count(*) FILTER (accepted) AS accepted_steps, count(*) FILTER (NOT accepted) AS rejected_steps,
       coalesce(sum(step_m) FILTER (accepted), 0) AS distance_m,
       coalesce(sum(step_ms) FILTER (accepted), 0)::BIGINT AS tracked_ms,
       3600 * distance_m / nullif(tracked_ms, 0) AS mean_speed_kmh
FROM steps
GROUP BY 1, 2
