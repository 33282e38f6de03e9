WITH track AS (
    SELECT * FROM {{timed_active_reports}}
    WHERE delay IS NOT NULL AND laststopid IS NOT NULL AND finalstopid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, lastupdate ORDER BY received_at DESC) = 1
), turnarounds AS (
    SELECT *, lead(delay) OVER w AS next_delay
    FROM track WINDOW w AS (PARTITION BY id ORDER BY lastupdate)
    QUALIFY laststopid = finalstopid AND lead(laststopid != finalstopid) OVER w
        AND lead(lastupdate) OVER w - lastupdate <= 1800000
)
SELECT laststopid AS stopid, lineid, count(*) AS turnarounds, count(*) FILTER (delay > 0) AS late_arrivals,
       count(*) FILTER (delay > 0 AND next_delay > 0) AS still_late, avg(delay - next_delay) AS mean_improvement
FROM turnarounds
GROUP BY ALL
