WITH reports AS {{active_feed_reports}} SELECT * FROM {{positions_of_reports}}
