WITH track AS {{numbered_positions}}, inside AS (
    SELECT area_id, id, seq
    FROM track JOIN watch_areas ON lat BETWEEN lat_min AND lat_max AND lng BETWEEN lng_min AND lng_max
), was_inside AS (
    SELECT area_id, id, seq + 1 AS seq FROM inside
)
SELECT area_id, id, lastupdate, crossing, lat, lng
FROM (
    SELECT *, 'enter' AS crossing FROM (FROM inside EXCEPT FROM was_inside)
    UNION ALL
    SELECT *, 'exit' FROM (FROM was_inside EXCEPT FROM inside)
) JOIN track USING (id, seq)
