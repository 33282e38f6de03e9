SELECT * FROM position_reports
WHERE id IS NOT NULL AND lastupdate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastupdate DESC, received_at DESC) = 1
