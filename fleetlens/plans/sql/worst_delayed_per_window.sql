SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY delay DESC, id) AS rank,
       id, delay AS max_delay, lastupdate
FROM (
    SELECT * FROM {{windowed_delayed_reports}}
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY window_start, id ORDER BY delay DESC, lastupdate DESC) = 1
)
QUALIFY rank <= 3
