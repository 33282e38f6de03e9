WITH RECURSIVE hot AS (
    SELECT *, row_number() OVER (ORDER BY event_date, cell_y, cell_x) AS cell
    FROM (
        SELECT epoch_ms(lastupdate)::DATE AS event_date, floor(lat * 500)::BIGINT AS cell_y,
               floor(lng * 500)::BIGINT AS cell_x, count(*) AS n, sum(delay) AS total
        FROM {{located_active_reports}}
        WHERE lastupdate IS NOT NULL AND delay IS NOT NULL
        GROUP BY ALL
        HAVING n >= 3 AND 2 * count(*) FILTER (delay > 3) >= n
    )
), touching AS (
    SELECT a.cell AS source, b.cell AS target
    FROM hot a JOIN hot b USING (event_date)
    WHERE abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
), reach(cell, reached) AS (
    SELECT cell, cell FROM hot
    UNION
    SELECT cell, target FROM reach JOIN touching ON source = reached
)
SELECT event_date, arg_min(cell_y, cell) AS cell_y, arg_min(cell_x, cell) AS cell_x, count(*) AS cells,
       sum(n)::BIGINT AS reports, sum(total) / sum(n) AS mean_delay
FROM hot JOIN (SELECT cell, min(reached) AS region FROM reach GROUP BY cell) USING (cell)
GROUP BY event_date, region
