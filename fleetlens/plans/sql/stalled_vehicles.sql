WITH track AS (
    SELECT * FROM {{timed_active_reports}}
    WHERE laststopid IS NOT NULL AND finalstopid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, lastupdate ORDER BY received_at DESC) = 1
), flagged AS (
    SELECT *, (laststopid = lag(laststopid) OVER w AND finalstopid = lag(finalstopid) OVER w
               AND lastupdate - lag(lastupdate) OVER w <= 300000) IS NOT TRUE AS starts
    FROM track WINDOW w AS (PARTITION BY id ORDER BY lastupdate)
)
SELECT id, min(lastupdate) AS start_ms, max(lastupdate) AS end_ms, count(*) AS reports,
       arg_min(lineid, lastupdate) AS lineid, laststopid AS stopid,
       arg_max(delay, lastupdate) - arg_min(delay, lastupdate) AS delay_gain
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY lastupdate) AS run FROM flagged)
WHERE laststopid != finalstopid
GROUP BY id, run, laststopid
HAVING end_ms - start_ms >= 300000
