WITH reports AS MATERIALIZED {{active_feed_reports}}
SELECT 1 AS task, id, lastupdate AS time_ms, lat AS value_a, lng AS value_b FROM {{positions_of_reports}}
UNION ALL SELECT 2, id, lastupdate, laststopid, finalstopid FROM {{final_stops_of_reports}}
UNION ALL SELECT 3, id, lastupdate, previous_delay, current_delay FROM {{improvements_of_reports}}
UNION ALL SELECT 4, NULL, epoch_ms(window_start::TIMESTAMP), min_delay, max_delay FROM {{delay_extremes_of_reports}}
UNION ALL SELECT 5, id, datetime_to, min_interval, max_interval FROM {{gap_extremes_of_reports}}
