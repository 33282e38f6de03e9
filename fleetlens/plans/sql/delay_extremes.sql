WITH reports AS {{active_vehicles}} SELECT * EXCLUDE (line) FROM {{delay_extremes_of_reports}}
