-- Task 2 over a relation named "reports".
SELECT *, printf('id: %s | laststopid: %5d | finalstopid: %5d | ',
                 lpad(id, greatest(6, length(id))::INTEGER, ' '), laststopid, finalstopid) AS line
FROM reports
WHERE vtype = 2 AND laststopid = finalstopid
