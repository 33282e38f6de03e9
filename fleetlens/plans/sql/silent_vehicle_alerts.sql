SELECT id, lastupdate AS last_seen_ms, lineid, laststopid, lat, lng
FROM (
    SELECT * FROM position_reports
    WHERE id IS NOT NULL AND lastupdate IS NOT NULL AND isinactive IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, lastupdate ORDER BY received_at DESC) = 1
)
WINDOW w AS (PARTITION BY id ORDER BY lastupdate)
QUALIFY lower(isinactive) != 'true' AND coalesce(lead(lastupdate) OVER w, max(lastupdate) OVER ()) - lastupdate > 60000
