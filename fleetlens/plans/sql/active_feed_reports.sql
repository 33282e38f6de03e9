SELECT * EXCLUDE (file_name) FROM {{parse_feed}} WHERE lower(isinactive) != 'true'
