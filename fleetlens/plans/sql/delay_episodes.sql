WITH track AS (
    SELECT * FROM {{timed_active_reports}}
    WHERE delay IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, lastupdate ORDER BY received_at DESC) = 1
), flagged AS (
    SELECT *, (lag(delay) OVER w > 0 AND lastupdate - lag(lastupdate) OVER w <= 300000) IS NOT TRUE AS starts,
           (lead(lastupdate) OVER w - lastupdate <= 300000) IS TRUE AS followed
    FROM track WINDOW w AS (PARTITION BY id ORDER BY lastupdate)
    QUALIFY delay > 0
)
SELECT id, min(lastupdate) AS start_ms, max(lastupdate) AS end_ms, count(*) AS reports,
       first(lineid ORDER BY lastupdate) AS lineid, first(laststopid ORDER BY lastupdate) AS onset_stopid,
       max(delay) AS peak_delay, first(lastupdate ORDER BY delay DESC, lastupdate) AS peak_ms,
       last(followed ORDER BY lastupdate) AS recovered
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY lastupdate) AS run FROM flagged)
GROUP BY id, run
