-- Task 5 over a relation named "reports".
WITH histories AS (
    SELECT id, list(lastupdate) OVER (PARTITION BY id ORDER BY lastupdate ROWS 9 PRECEDING) AS times
    FROM reports
    WHERE id IS NOT NULL AND lastupdate IS NOT NULL
), extremes AS (
    SELECT id, times[1] AS span_start, times[2] AS datetime_from, times[10] AS datetime_to,
           list_min([times[i + 1] - times[i] FOR i IN range(1, 10)]) AS min_interval,
           list_max([times[i + 1] - times[i] FOR i IN range(1, 10)]) AS max_interval
    FROM histories
    WHERE len(times) = 10
)
SELECT *, printf('ID: %s | From: %s | To: %s | Min Interval: %5.2fs | Max Interval: %5.2fs',
                 lpad(id, greatest(6, length(id))::INTEGER, ' '),
                 strftime(epoch_ms(datetime_from), '%Y-%m-%d %H:%M:%S'),
                 strftime(epoch_ms(datetime_to), '%Y-%m-%d %H:%M:%S'),
                 (min_interval + 5) // 10 / 100, (max_interval + 5) // 10 / 100) AS line
FROM extremes
