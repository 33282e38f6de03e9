SELECT file_name, received_at, received_at::DATE AS received_date, message FROM feed_messages
