SELECT * FROM position_reports WHERE lower(isinactive) != 'true'
