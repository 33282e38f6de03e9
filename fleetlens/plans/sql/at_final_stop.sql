WITH reports AS {{active_vehicles}} SELECT * EXCLUDE (received_at, line) FROM {{final_stops_of_reports}}
