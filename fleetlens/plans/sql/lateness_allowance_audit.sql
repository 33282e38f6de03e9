SELECT received_date, allowance_s, count(*) AS reports,
       count(*) FILTER (lag_ms > allowance_s * 1000) AS late_reports,
       count(DISTINCT id) FILTER (lag_ms > allowance_s * 1000) AS late_vehicles
FROM (
    SELECT *, unnest([0, 5, 10, 20, 40, 60, 300]) AS allowance_s
    FROM (
        SELECT id, received_at::DATE AS received_date,
               max(lastupdate) OVER (ORDER BY epoch_us(received_at)
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - lastupdate AS lag_ms
        FROM {{active_vehicles}}
        WHERE lastupdate IS NOT NULL
    )
)
GROUP BY 1, 2
