WITH track AS {{plausible_delay_track}}
SELECT now.id, now.lastupdate, bool_or(later.delay <= 0) AS recovered
FROM track now JOIN track later ON later.id = now.id AND later.lastupdate - now.lastupdate BETWEEN 1 AND 600000
WHERE now.delay > 0
GROUP BY ALL
HAVING max(later.lastupdate) - now.lastupdate >= 540000
