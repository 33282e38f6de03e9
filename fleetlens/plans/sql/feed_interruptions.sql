WITH times AS (
    SELECT received_at FROM position_reports UNION SELECT received_at FROM feed_messages
), silences AS (
    SELECT lag(received_at) OVER (ORDER BY received_at) AS silent_from, received_at AS silent_until,
           epoch_us(silent_until) - epoch_us(silent_from) AS silence_us
    FROM times
    QUALIFY silence_us > 60000000
)
SELECT silent_from, silent_until, silence_us, count(*) AS messages_after
FROM silences JOIN times ON received_at >= silent_until AND received_at < silent_until + INTERVAL 10 SECOND
GROUP BY ALL
