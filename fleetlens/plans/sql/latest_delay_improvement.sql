SELECT id, row_number() OVER (ORDER BY improvement DESC, id) AS rank,
       improvement, previous_delay, current_delay, lastupdate
FROM {{delay_changes_by_arrival}}
WHERE improvement > 0 AND seq = reports
