WITH flagged AS (
    SELECT *, (lastupdate - lag(lastupdate) OVER w <= 300000) IS NOT TRUE AS starts
    FROM {{timed_active_reports}}
    WINDOW w AS (PARTITION BY id ORDER BY lastupdate)
)
SELECT id, min(lastupdate) AS start_ms, max(lastupdate) AS end_ms, count(*) AS reports,
       count(DISTINCT lineid) AS lines_served, max(delay) AS max_delay
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY lastupdate) AS run FROM flagged)
GROUP BY id, run
