WITH messages AS (
    SELECT DISTINCT received_at, id, lastupdate, lat, lng, laststopid FROM {{located_active_reports}}
), nearest AS (
    SELECT received_at, stopid, {{great_circle_m}} AS distance_m
    FROM messages JOIN {{located_stops}} ON other_lat BETWEEN lat - 0.001 AND lat + 0.001
    WHERE distance_m <= 100
    QUALIFY row_number() OVER (PARTITION BY received_at ORDER BY distance_m, stopid) = 1
)
SELECT received_at, id, lastupdate, stopid, distance_m, stopid = laststopid AS agrees
FROM messages LEFT JOIN nearest USING (received_at)
