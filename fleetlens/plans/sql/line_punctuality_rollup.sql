WITH reports AS (SELECT * FROM {{timed_active_reports}} WHERE delay IS NOT NULL AND laststopid IS NOT NULL)
SELECT CASE grouping(event_date, vtype, lineid)
           WHEN 0 THEN 'line' WHEN 1 THEN 'vtype' WHEN 3 THEN 'date' ELSE 'total' END AS grain,
       event_date, vtype, lineid, count(*) AS arrivals, count(DISTINCT id) AS vehicles,
       count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay = 0) AS on_time,
       count(*) FILTER (delay > 0) AS delayed, avg(delay) AS mean_delay
FROM (SELECT *, epoch_ms(lastupdate)::DATE AS event_date FROM {{arrivals_of_reports}})
GROUP BY ROLLUP (event_date, vtype, lineid)
HAVING count(*) > 0
