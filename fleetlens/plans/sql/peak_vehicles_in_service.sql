WITH presences AS (
    SELECT lineid, lastupdate AS start_ms,
           least(lastupdate + 60000, lead(lastupdate) OVER (PARTITION BY lineid, id ORDER BY lastupdate)) AS end_ms
    FROM (SELECT DISTINCT lineid, id, lastupdate FROM {{timed_active_reports}} WHERE lineid IS NOT NULL)
), daily AS (
    SELECT lineid, midnight, greatest(start_ms, midnight) AS from_ms, least(end_ms, midnight + 86400000) AS to_ms
    FROM (SELECT *, (floor(start_ms / 86400000)::BIGINT + unnest([0, 1])) * 86400000 AS midnight FROM presences)
    WHERE from_ms < to_ms
), counts AS (
    SELECT *, sum(change) OVER (PARTITION BY lineid, midnight ORDER BY ms)::BIGINT AS vehicles
    FROM (SELECT lineid, midnight, unnest([from_ms, to_ms]) AS ms, unnest([1, -1]) AS change FROM daily)
)
SELECT lineid, epoch_ms(midnight)::DATE AS event_date, max(vehicles) AS peak_vehicles,
       first(ms ORDER BY vehicles DESC, ms) AS peak_ms, sum(-change * ms)::BIGINT AS vehicle_ms
FROM counts
GROUP BY ALL
