SELECT message FROM feed_messages
