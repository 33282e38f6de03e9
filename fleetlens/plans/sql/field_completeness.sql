SELECT received_date, field, count(*) AS reports, count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (replace(value, ' ', '') = '') AS blank_count,
       count(DISTINCT vehicle) FILTER (value IS NULL) AS vehicles_affected
FROM (
    SELECT received_at::DATE AS received_date, id AS vehicle, COLUMNS(* EXCLUDE (received_at))::VARCHAR
    FROM position_reports
) UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (received_date, vehicle))))
GROUP BY ALL
