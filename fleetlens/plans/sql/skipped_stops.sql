WITH track AS (
    SELECT * FROM {{timed_active_reports}}
    WHERE routeid IS NOT NULL AND laststopid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, lastupdate ORDER BY received_at DESC) = 1
), places AS (
    SELECT routeid, stopid AS laststopid, min(stop_seq) AS place FROM route_stops GROUP BY ALL
), pairs AS (
    SELECT id, routeid, lag(place) OVER w AS older, place AS newer
    FROM track LEFT JOIN places USING (routeid, laststopid)
    WINDOW w AS (PARTITION BY id ORDER BY lastupdate)
    QUALIFY routeid = lag(routeid) OVER w AND lastupdate - lag(lastupdate) OVER w <= 60000
)
SELECT routeid, stop_seq, stopid, count(*) AS skips, count(DISTINCT id) AS vehicles
FROM pairs JOIN route_stops USING (routeid)
WHERE stop_seq > older AND stop_seq < newer
GROUP BY ALL
