-- Task 4 over a relation named "reports".
SELECT *, printf('window start: %s | window end: %s | elements: %4d | min delay: %5.2f | max delay: %5.2f | ',
                 window_start, window_end, elements_len,
                 min_delay::VARCHAR::DECIMAL(30, 2)::DOUBLE, max_delay::VARCHAR::DECIMAL(30, 2)::DOUBLE) AS line
FROM (
    SELECT strftime(epoch_ms(start_ms), '%Y-%m-%d %H:%M:%S') AS window_start,
           strftime(epoch_ms(start_ms + 180000), '%Y-%m-%d %H:%M:%S') AS window_end,
           min(delay) AS min_delay, max(delay) AS max_delay, count(*) AS elements_len
    FROM (
        SELECT delay, (floor(lastupdate / 10000)::BIGINT - unnest(range(18))) * 10000 AS start_ms
        FROM reports
        WHERE lastupdate IS NOT NULL AND delay > 0
    )
    GROUP BY start_ms
)
