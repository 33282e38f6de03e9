SELECT snapshot_ms, id, lastupdate, lat, lng, lineid, delay
FROM (
    SELECT *, (floor(lastupdate / 60000)::BIGINT + unnest(range(4))) * 60000 AS snapshot_ms
    FROM position_reports
    WHERE id IS NOT NULL AND isinactive IS NOT NULL
)
WHERE lastupdate > snapshot_ms - 180000 AND lastupdate <= snapshot_ms
QUALIFY row_number() OVER (PARTITION BY snapshot_ms, id ORDER BY lastupdate DESC, received_at DESC) = 1
    AND lower(isinactive) != 'true'
