SELECT DISTINCT * EXCLUDE (received_at) FROM position_reports WHERE lastupdate IS NOT NULL
