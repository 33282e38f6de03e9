SELECT * EXCLUDE (received_at), epoch_ms(lastupdate)::DATE AS event_date,
       min(received_at) OVER w AS first_received_at, max(received_at) OVER w AS last_received_at,
       count(DISTINCT received_at) OVER w AS messages
FROM position_reports
WHERE id IS NOT NULL AND lastupdate IS NOT NULL
WINDOW w AS (PARTITION BY id, lastupdate)
QUALIFY row_number() OVER (PARTITION BY id, lastupdate ORDER BY received_at DESC) = 1
