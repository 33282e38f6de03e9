SELECT * FROM {{active_vehicles}} WHERE id IS NOT NULL AND lastupdate IS NOT NULL
