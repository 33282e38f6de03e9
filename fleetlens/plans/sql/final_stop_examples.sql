WITH track AS (
    SELECT * FROM {{timed_active_reports}}
    WHERE routeid IS NOT NULL AND laststopid IS NOT NULL AND finalstopid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, lastupdate ORDER BY received_at DESC) = 1
)
SELECT id, now.lastupdate, min(later.lastupdate - now.lastupdate) AS actual_ms
FROM track now JOIN track later USING (id, routeid, finalstopid)
WHERE now.laststopid != finalstopid AND later.laststopid = finalstopid
  AND later.lastupdate - now.lastupdate BETWEEN 1 AND 3600000
GROUP BY ALL
