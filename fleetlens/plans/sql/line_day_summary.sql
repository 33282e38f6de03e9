SELECT epoch_ms(lastupdate)::DATE AS event_date, lineid, count(*) AS reports,
       count(*) FILTER (delay > 0) AS delayed_reports, count(DISTINCT id) AS vehicles,
       min(delay) AS min_delay, max(delay) AS max_delay, avg(delay) AS mean_delay,
       count(*) FILTER (received_at::DATE > epoch_ms(lastupdate)::DATE) AS late_reports
FROM {{active_vehicles}}
WHERE lastupdate IS NOT NULL AND delay IS NOT NULL
GROUP BY 1, 2
