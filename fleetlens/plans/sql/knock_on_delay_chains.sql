WITH RECURSIVE track AS (
    SELECT * FROM {{timed_active_reports}}
    WHERE delay IS NOT NULL AND laststopid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, lastupdate ORDER BY received_at DESC) = 1
), late AS (
    SELECT *, max(lastupdate) FILTER (starts) OVER (PARTITION BY id ORDER BY lastupdate) AS start_ms
    FROM (
        SELECT id, lastupdate, laststopid,
               (lag(delay) OVER w > 3 AND lastupdate - lag(lastupdate) OVER w <= 300000) IS NOT TRUE AS starts
        FROM track WINDOW w AS (PARTITION BY id ORDER BY lastupdate)
        QUALIFY delay > 3
    )
), episodes AS (
    SELECT e.id, e.start_ms, p.id AS parent_id, p.start_ms AS parent_start_ms
    FROM (SELECT * FROM late WHERE starts) e
    LEFT JOIN late p ON p.laststopid = e.laststopid AND p.id != e.id AND e.start_ms - p.lastupdate BETWEEN 1 AND 180000
    QUALIFY row_number() OVER (PARTITION BY e.id, e.start_ms ORDER BY p.lastupdate DESC, p.id) = 1
), chains AS (
    SELECT id, start_ms, parent_id, id AS root_id, start_ms AS root_start_ms, 0::BIGINT AS depth
    FROM episodes WHERE parent_id IS NULL
    UNION ALL
    SELECT e.id, e.start_ms, e.parent_id, root_id, root_start_ms, depth + 1
    FROM episodes e JOIN chains c ON c.id = e.parent_id AND c.start_ms = e.parent_start_ms
)
SELECT * FROM chains
