-- Task 3 over a relation named "reports".
SELECT floor(lastupdate / 10000)::BIGINT * 10000 AS window_start,
       row_number() OVER (PARTITION BY floor(lastupdate / 10000)
                          ORDER BY improvement DESC, id, lastupdate, previous_delay) AS rank,
       *,
       printf('ID: %s | improvement: %.2f | previous Delay: %.2f | current Delay: %.2f | lastupdate: %s',
              id, improvement::VARCHAR::DECIMAL(30, 2)::DOUBLE, previous_delay::VARCHAR::DECIMAL(30, 2)::DOUBLE,
              current_delay::VARCHAR::DECIMAL(30, 2)::DOUBLE,
              strftime(epoch_ms(lastupdate), '%Y-%m-%d %H:%M:%S')) AS line
FROM {{delay_changes_of_reports}}
WHERE improvement > 0
