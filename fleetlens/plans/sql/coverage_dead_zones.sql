WITH track AS (
    SELECT * FROM position_reports
    WHERE id IS NOT NULL AND lastupdate IS NOT NULL AND isinactive IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, lastupdate ORDER BY received_at DESC) = 1
), gaps AS (
    SELECT *, lead(lastupdate) OVER (PARTITION BY id ORDER BY lastupdate) - lastupdate AS gap_ms,
           gap_ms BETWEEN 60001 AND 1800000 AS dropout
    FROM track
)
SELECT floor(lat * 200)::BIGINT AS cell_y, floor(lng * 200)::BIGINT AS cell_x, count(*) AS reports,
       count(*) FILTER (dropout) AS dropouts, count(DISTINCT id) FILTER (dropout) AS vehicles,
       (sum(gap_ms) FILTER (dropout))::BIGINT AS silent_ms, dropouts / reports AS dropout_share
FROM gaps
WHERE lower(isinactive) != 'true' AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)
GROUP BY 1, 2
HAVING dropouts > 0
