WITH reports AS (SELECT * FROM {{timed_active_reports}} WHERE routeid IS NOT NULL AND laststopid IS NOT NULL)
SELECT routeid, stopid, event_date, count(*) AS headways, count(*) FILTER (headway < 60000) AS bunched,
       avg(headway) AS mean_ms, max(headway) AS max_ms,
       sum(headway * headway) / nullif(2 * sum(headway), 0) AS expected_wait_ms
FROM (
    SELECT *, epoch_ms(lastupdate)::DATE AS event_date,
           lastupdate - lag(lastupdate) OVER (PARTITION BY routeid, stopid, event_date ORDER BY lastupdate) AS headway
    FROM {{arrivals_of_reports}}
)
WHERE headway <= 3600000
GROUP BY ALL
