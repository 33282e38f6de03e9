WITH reports AS (SELECT * FROM {{timed_active_reports}} WHERE laststopid IS NOT NULL)
SELECT * FROM {{arrivals_of_reports}}
