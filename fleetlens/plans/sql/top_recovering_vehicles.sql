SELECT event_date, lineid,
       row_number() OVER (PARTITION BY event_date, lineid ORDER BY round(total_improvement, 6) DESC, id) AS rank,
       id, cuts, total_improvement, best_improvement
FROM (
    SELECT epoch_ms(lastupdate)::DATE AS event_date, lineid, id,
           count(*) AS cuts, sum(improvement) AS total_improvement, max(improvement) AS best_improvement
    FROM {{delay_changes_by_arrival}}
    WHERE improvement > 0 AND lineid IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 3
