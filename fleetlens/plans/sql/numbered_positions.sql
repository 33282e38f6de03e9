SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastupdate) AS seq
FROM (
    SELECT id, lastupdate, lat, lng, delay
    FROM {{timed_active_reports}}
    WHERE lat IS NOT NULL AND lng IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, lastupdate ORDER BY received_at DESC) = 1
)
