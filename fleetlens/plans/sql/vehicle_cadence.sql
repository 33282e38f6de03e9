WITH instants AS (
    SELECT id, epoch_ms(lastupdate)::DATE AS event_date, lastupdate, count(*) AS copies
    FROM {{timed_active_reports}}
    GROUP BY ALL
), days AS (
    SELECT id, event_date, sum(copies)::BIGINT AS reports, count(*) AS instants, count(gap) AS n,
           list(gap ORDER BY gap) FILTER (gap IS NOT NULL) AS gaps, count(*) FILTER (gap > 60000) AS long_gaps
    FROM (
        SELECT *, lastupdate - lag(lastupdate) OVER (PARTITION BY id, event_date ORDER BY lastupdate) AS gap
        FROM instants
    )
    GROUP BY ALL
)
SELECT id, event_date, reports, instants, gaps[1] AS min_gap_ms, gaps[(50 * n + 99) // 100] AS median_gap_ms,
       gaps[(95 * n + 99) // 100] AS p95_gap_ms, gaps[n] AS max_gap_ms, long_gaps
FROM days
