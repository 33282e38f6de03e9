WITH flagged AS (
    SELECT area_id, id, lastupdate, delay,
           (seq - lag(seq) OVER w = 1 AND lastupdate - lag(lastupdate) OVER w <= 300000) IS NOT TRUE AS starts
    FROM {{numbered_positions}} JOIN watch_areas ON lat BETWEEN lat_min AND lat_max AND lng BETWEEN lng_min AND lng_max
    WINDOW w AS (PARTITION BY area_id, id ORDER BY seq)
)
SELECT area_id, id, min(lastupdate) AS entered_ms, max(lastupdate) AS last_inside_ms, count(*) AS reports,
       last(delay ORDER BY lastupdate) - first(delay ORDER BY lastupdate) AS delay_gain
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY area_id, id ORDER BY lastupdate) AS visit FROM flagged)
GROUP BY area_id, id, visit
