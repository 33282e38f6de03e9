SELECT routeid, laststopid, floor(lastupdate / 10000)::BIGINT * 10000 AS window_start,
       count(DISTINCT id) AS vehicles, max(delay) AS max_delay,
       first(id ORDER BY delay DESC, id) FILTER (delay IS NOT NULL) AS most_delayed_id
FROM {{timed_active_reports}}
WHERE routeid IS NOT NULL AND laststopid != finalstopid
GROUP BY ALL
HAVING vehicles > 1
