WITH reports AS {{active_vehicles}} SELECT line FROM {{delay_extremes_of_reports}}
