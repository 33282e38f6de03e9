-- Consecutive pairs in a relation named "reports".
SELECT id, previous_delay - delay AS improvement, previous_delay, delay AS current_delay, lastupdate
FROM (
    SELECT *, lag(delay) OVER (PARTITION BY id ORDER BY lastupdate, globalid NULLS FIRST, delay) AS previous_delay
    FROM reports
    WHERE id IS NOT NULL AND lastupdate IS NOT NULL AND delay IS NOT NULL
)
WHERE previous_delay IS NOT NULL
