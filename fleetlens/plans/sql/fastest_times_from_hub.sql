WITH RECURSIVE links AS (
    SELECT from_stopid, to_stopid, list(travel_ms ORDER BY travel_ms)[(count(*) + 1) // 2] AS cost
    FROM {{traversals}}
    GROUP BY 1, 2
), hub AS (
    SELECT stopid FROM {{stop_arrivals}} GROUP BY stopid ORDER BY count(*) DESC, stopid LIMIT 1
), walks(stopid, travel_ms, hops) AS (
    SELECT stopid, 0::BIGINT, 0::BIGINT FROM hub
    UNION ALL
    SELECT to_stopid, min(travel_ms + cost), hops + 1
    FROM walks JOIN links ON from_stopid = stopid
    WHERE hops < (SELECT count(DISTINCT to_stopid) FROM links)
    GROUP BY to_stopid, hops
)
SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY stopid ORDER BY travel_ms, hops) = 1
