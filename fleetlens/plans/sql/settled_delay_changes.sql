SELECT id, seq, improvement, previous_delay, current_delay, lastupdate
FROM {{delay_changes_by_arrival}}
WHERE seq > 1 AND seq + 2 <= reports
