WITH track AS (
    SELECT id, lastupdate, CASE WHEN {{great_circle_m}} <= 30 AND laststopid != finalstopid THEN stopid END AS stopid
    FROM {{located_active_reports}} LEFT JOIN {{located_stops}} ON stopid = laststopid
    WHERE id IS NOT NULL AND lastupdate IS NOT NULL AND laststopid IS NOT NULL AND finalstopid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, lastupdate ORDER BY received_at DESC) = 1
), flagged AS (
    SELECT *, (stopid = lag(stopid) OVER w AND lastupdate - lag(lastupdate) OVER w <= 60000) IS NOT TRUE AS starts
    FROM track WINDOW w AS (PARTITION BY id ORDER BY lastupdate)
), calls AS (
    SELECT stopid, min(lastupdate) AS start_ms, (max(lastupdate) - min(lastupdate)) // 1000 AS dwell_s
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY lastupdate) AS run FROM flagged)
    WHERE stopid IS NOT NULL
    GROUP BY id, run, stopid
)
SELECT stopid, hour(epoch_ms(start_ms))::INTEGER AS hour_of_day, count(*) AS calls,
       list(dwell_s ORDER BY dwell_s)[(50 * count(*) + 99) // 100] AS median_s,
       list(dwell_s ORDER BY dwell_s)[(90 * count(*) + 99) // 100] AS p90_s, max(dwell_s) AS max_s
FROM calls
GROUP BY 1, 2
