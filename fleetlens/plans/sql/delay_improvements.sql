SELECT * FROM {{delay_changes}} WHERE improvement > 0
