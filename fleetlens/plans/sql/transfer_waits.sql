WITH reports AS (
    SELECT * FROM {{timed_active_reports}} WHERE lineid IS NOT NULL AND laststopid IS NOT NULL
), calls AS (
    SELECT id, lastupdate, stopid, lineid, count(*) OVER (PARTITION BY stopid, lineid) AS arrivals
    FROM {{arrivals_of_reports}}
), waits AS (
    SELECT a.id, a.lastupdate, a.stopid, a.lineid AS from_lineid, b.lineid AS to_lineid, a.arrivals,
           min(b.lastupdate - a.lastupdate) AS wait_ms
    FROM calls a JOIN calls b
      ON a.stopid = b.stopid AND a.lineid != b.lineid AND b.lastupdate BETWEEN a.lastupdate AND a.lastupdate + 900000
    GROUP BY ALL
)
SELECT stopid, from_lineid, to_lineid, arrivals, count(*) AS connections,
       avg(wait_ms) AS mean_wait_ms, max(wait_ms) AS max_wait_ms
FROM waits
GROUP BY ALL
