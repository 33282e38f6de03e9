SELECT id, lastupdate, delay FROM {{timed_active_reports}}
WHERE delay BETWEEN -60 AND 120
QUALIFY row_number() OVER (PARTITION BY id, lastupdate ORDER BY received_at DESC) = 1
