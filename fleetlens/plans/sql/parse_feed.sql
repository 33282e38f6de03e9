SELECT * EXCLUDE (fault) FROM {{decoded_messages}} WHERE fault IS NULL
