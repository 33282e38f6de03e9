WITH track AS (
    SELECT * FROM {{timed_active_reports}}
    WHERE vtype = 2 AND laststopid IS NOT NULL AND finalstopid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, lastupdate ORDER BY received_at DESC) = 1
), flagged AS (
    SELECT *, (laststopid = lag(laststopid) OVER w AND finalstopid = lag(finalstopid) OVER w
               AND lastupdate - lag(lastupdate) OVER w <= 300000) IS NOT TRUE AS starts
    FROM track WINDOW w AS (PARTITION BY id ORDER BY lastupdate)
)
SELECT id, min(lastupdate) AS arrived_ms, laststopid AS stopid, stop_name,
       max(lastupdate) - min(lastupdate) AS layover_ms, count(*) AS reports,
       first(delay ORDER BY lastupdate) AS arrival_delay
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY lastupdate) AS run FROM flagged)
LEFT JOIN stops ON stops.stopid = laststopid
WHERE laststopid = finalstopid
GROUP BY id, run, laststopid, stop_name
