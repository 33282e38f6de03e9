WITH track AS (
    SELECT id, lastupdate, lineid, course, lower(isinactive) != 'true' AS active
    FROM position_reports
    WHERE id IS NOT NULL AND lastupdate IS NOT NULL AND lineid IS NOT NULL AND course IS NOT NULL
      AND isinactive IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, lastupdate ORDER BY received_at DESC) = 1
), flagged AS (
    SELECT *, (lineid, course, active) IS DISTINCT FROM lag((lineid, course, active)) OVER w AS starts
    FROM track WINDOW w AS (PARTITION BY id ORDER BY lastupdate)
), periods AS (
    SELECT id, version, lineid, course, active, min(lastupdate) AS valid_from, count(*) AS reports
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY lastupdate) AS version FROM flagged)
    GROUP BY ALL
)
SELECT * EXCLUDE (reports), lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, reports FROM periods
