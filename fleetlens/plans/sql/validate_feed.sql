SELECT file_name, coalesce(fault, 'missing') AS reason, CASE WHEN fault IS NULL THEN missing END AS missing_fields
FROM (
    SELECT *, concat_ws(',',
        if(delay IS NULL, 'delay', NULL), if(finalstopid IS NULL, 'finalstopid', NULL), if(id IS NULL, 'id', NULL),
        if(isinactive IS NULL, 'isinactive', NULL), if(laststopid IS NULL, 'laststopid', NULL),
        if(lastupdate IS NULL, 'lastupdate', NULL), if(lat IS NULL, 'lat', NULL), if(lng IS NULL, 'lng', NULL),
        if(vtype IS NULL, 'vtype', NULL)) AS missing
    FROM {{decoded_messages}}
)
WHERE fault IS NOT NULL OR (lower(isinactive) IS DISTINCT FROM 'true' AND missing != '')
