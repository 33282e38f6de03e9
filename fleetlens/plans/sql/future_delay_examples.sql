WITH track AS {{plausible_delay_track}}
SELECT now.id, now.lastupdate, now.delay, arg_min(later.delay, later.lastupdate) AS actual_delay
FROM track now JOIN track later ON later.id = now.id AND later.lastupdate - now.lastupdate BETWEEN 300000 AND 360000
GROUP BY ALL
