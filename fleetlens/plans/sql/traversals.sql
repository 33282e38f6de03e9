SELECT stopid AS from_stopid, lead(stopid) OVER w AS to_stopid, lastupdate,
       lead(lastupdate) OVER w - lastupdate AS travel_ms, lead(delay) OVER w - delay AS gain
FROM {{stop_arrivals}}
WINDOW w AS (PARTITION BY id ORDER BY lastupdate)
QUALIFY from_stopid != to_stopid AND travel_ms <= 900000
