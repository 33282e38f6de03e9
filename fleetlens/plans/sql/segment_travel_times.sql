SELECT from_stopid, to_stopid, hour(epoch_ms(lastupdate))::INTEGER AS hour_of_day, count(*) AS traversals,
       list(travel_ms ORDER BY travel_ms)[(50 * count(*) + 99) // 100] AS median_ms,
       list(travel_ms ORDER BY travel_ms)[(90 * count(*) + 99) // 100] AS p90_ms, avg(gain) AS mean_delay_gain
FROM {{traversals}}
GROUP BY 1, 2, 3
