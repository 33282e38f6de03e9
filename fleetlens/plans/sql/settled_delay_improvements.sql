SELECT * FROM {{settled_delay_changes}} WHERE improvement > 0
