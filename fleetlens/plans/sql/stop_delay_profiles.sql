SELECT laststopid AS stopid, count(*) AS reports,
       avg((delay <= 0)::INTEGER) AS share_on_time, avg((delay > 0 AND delay <= 2)::INTEGER) AS share_slight,
       avg((delay > 2 AND delay <= 5)::INTEGER) AS share_late, avg((delay > 5)::INTEGER) AS share_severe
FROM {{active_vehicles}}
WHERE laststopid IS NOT NULL AND delay IS NOT NULL
GROUP BY ALL
