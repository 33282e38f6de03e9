SELECT * EXCLUDE (received_at) FROM {{active_vehicles}} WHERE delay > 0
