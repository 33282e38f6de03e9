WITH segments AS (
    SELECT routeid, other_lat AS lat_a, other_lng AS lng_a,
           lead(other_lat) OVER w AS lat_b, lead(other_lng) OVER w AS lng_b
    FROM route_stops JOIN {{located_stops}} USING (stopid)
    WINDOW w AS (PARTITION BY routeid ORDER BY stop_seq)
    QUALIFY lat_b IS NOT NULL
), planar AS (
    SELECT received_at, id, lastupdate, routeid,
           (lng_a - lng) * 111195 * cos(radians(lat)) AS x, (lat_a - lat) * 111195 AS y,
           (lng_b - lng_a) * 111195 * cos(radians(lat)) AS dx, (lat_b - lat_a) * 111195 AS dy,
           if(dx = 0 AND dy = 0, 0, least(1, greatest(0, -(x * dx + y * dy) / (dx * dx + dy * dy)))) AS t
    FROM {{located_active_reports}} JOIN segments USING (routeid)
)
SELECT received_at, id, lastupdate, routeid, min(sqrt(pow(x + t * dx, 2) + pow(y + t * dy, 2))) AS distance_m
FROM planar
GROUP BY ALL
HAVING distance_m > 100
