WITH RECURSIVE track AS (
    SELECT * FROM {{timed_active_reports}}
    WHERE laststopid IN (SELECT stopid FROM stops)
    QUALIFY row_number() OVER (PARTITION BY id, lastupdate ORDER BY received_at DESC) = 1
), moves AS (
    SELECT DISTINCT laststopid AS a, lag(laststopid) OVER w AS b
    FROM track WINDOW w AS (PARTITION BY id ORDER BY lastupdate)
    QUALIFY a != b AND lastupdate - lag(lastupdate) OVER w <= 300000
), links AS (
    SELECT DISTINCT unnest([a, b]) AS source, unnest([b, a]) AS target FROM moves
), reach(stopid, reached) AS (
    SELECT DISTINCT laststopid, laststopid FROM track
    UNION
    SELECT stopid, target FROM reach JOIN links ON source = reached
)
SELECT stopid, min(reached) AS component, count(*) AS component_size,
       (SELECT count(*) FROM links WHERE source = stopid) AS neighbours
FROM reach
GROUP BY stopid
