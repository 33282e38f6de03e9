SELECT received_at, id, lastupdate, newest - lastupdate AS lag_ms,
       len([k FOR k IN range(1, 19)
            IF delay > 0 AND (floor(lastupdate / 10000)::BIGINT + k) * 10000 <= newest_delayed - 20000])
           AS missed_windows
FROM (
    SELECT *, max(lastupdate) OVER earlier AS newest,
           max(lastupdate) FILTER (delay > 0) OVER earlier AS newest_delayed
    FROM {{active_vehicles}}
    WHERE lastupdate IS NOT NULL
    WINDOW earlier AS (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
WHERE lag_ms > 20000
