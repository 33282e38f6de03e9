WITH track AS (
    SELECT * FROM {{timed_active_reports}}
    WHERE routeid IS NOT NULL AND laststopid IS NOT NULL AND finalstopid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, lastupdate ORDER BY received_at DESC) = 1
), flagged AS (
    SELECT *, (routeid = lag(routeid) OVER w AND finalstopid = lag(finalstopid) OVER w
               AND lastupdate - lag(lastupdate) OVER w <= 600000) IS NOT TRUE AS starts
    FROM track WINDOW w AS (PARTITION BY id ORDER BY lastupdate)
)
SELECT id, min(lastupdate) AS start_ms, max(lastupdate) AS end_ms, routeid, finalstopid, count(*) AS reports,
       count(DISTINCT laststopid) AS stops_seen,
       first(delay ORDER BY lastupdate) FILTER (delay IS NOT NULL) AS start_delay,
       last(delay ORDER BY lastupdate) FILTER (delay IS NOT NULL) AS end_delay,
       max(delay) AS max_delay, last(laststopid ORDER BY lastupdate) = finalstopid AS completed
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY lastupdate) AS run FROM flagged)
GROUP BY id, run, routeid, finalstopid
