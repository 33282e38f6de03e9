-- The reports that first name a new stop, in a relation named "reports".
SELECT *, laststopid AS stopid
FROM (SELECT * FROM reports QUALIFY row_number() OVER (PARTITION BY id, lastupdate ORDER BY received_at DESC) = 1)
WINDOW w AS (PARTITION BY id ORDER BY lastupdate)
QUALIFY laststopid != lag(laststopid) OVER w AND lastupdate - lag(lastupdate) OVER w <= 60000
