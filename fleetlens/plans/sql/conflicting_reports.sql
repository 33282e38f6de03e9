WITH timed AS (
    SELECT * EXCLUDE (received_at) FROM position_reports WHERE id IS NOT NULL AND lastupdate IS NOT NULL
), conflicts AS (
    SELECT id, lastupdate, count(*) AS reports, count(DISTINCT timed) AS versions,
           min(delay) AS min_delay, max(delay) AS max_delay
    FROM timed
    GROUP BY id, lastupdate
    HAVING versions > 1
), differences AS (
    SELECT id, lastupdate, field
    FROM (
        SELECT id, lastupdate, COLUMNS(* EXCLUDE (id, lastupdate))::VARCHAR
        FROM timed SEMI JOIN conflicts USING (id, lastupdate)
    ) UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (id, lastupdate))))
    GROUP BY ALL
    HAVING count(DISTINCT [value]) > 1
)
SELECT id, lastupdate, reports, versions, string_agg(field, ',' ORDER BY field) AS differing_fields,
       min_delay, max_delay
FROM conflicts JOIN differences USING (id, lastupdate)
GROUP BY ALL
