SELECT lineid, window_start, min(delay) AS min_delay, max(delay) AS max_delay, count(*) AS elements_len
FROM {{windowed_delayed_reports}}
WHERE lineid IS NOT NULL
GROUP BY ALL
