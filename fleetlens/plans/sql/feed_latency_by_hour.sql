SELECT hour_start, n AS reports, latencies[1] AS min_ms, latencies[(50 * n + 99) // 100] AS p50_ms,
       latencies[(95 * n + 99) // 100] AS p95_ms, latencies[(99 * n + 99) // 100] AS p99_ms,
       latencies[n] AS max_ms, over_20s
FROM (
    SELECT epoch_ms(date_trunc('hour', received_at)) AS hour_start, count(*) AS n,
           list(latency ORDER BY latency) AS latencies, count(*) FILTER (latency > 20000) AS over_20s
    FROM (SELECT *, epoch_ms(date_trunc('millisecond', received_at)) - lastupdate AS latency FROM position_reports)
    WHERE lastupdate IS NOT NULL
    GROUP BY 1
)
