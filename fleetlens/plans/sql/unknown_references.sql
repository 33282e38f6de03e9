SELECT field, unknown_id, count(*) AS reports, count(DISTINCT id) AS vehicles,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (
    SELECT 'laststopid' AS field, laststopid AS unknown_id, id, received_at
    FROM position_reports ANTI JOIN stops ON laststopid = stopid
    UNION ALL
    SELECT 'finalstopid', finalstopid, id, received_at FROM position_reports ANTI JOIN stops ON finalstopid = stopid
    UNION ALL
    SELECT 'routeid', routeid, id, received_at FROM position_reports ANTI JOIN route_stops USING (routeid)
)
WHERE unknown_id IS NOT NULL
GROUP BY ALL
