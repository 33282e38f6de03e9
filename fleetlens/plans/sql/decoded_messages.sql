-- Every message with its 17 fields and, if it is malformed, the reason as "fault".
WITH documents AS (
    SELECT file_name, message, CASE WHEN json_valid(message) THEN message::JSON END AS doc FROM feed_messages
), judged AS (
    SELECT *, CASE
        WHEN regexp_full_match(message, '[\s\p{Z}]*') THEN 'empty'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN list_bool_or([json_type(doc, p) NOT IN ('OBJECT', 'NULL') FOR p IN ['$.geometry', '$.attributes']])
          OR list_bool_or([json_type(doc, p) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
                           FOR p IN ['$.geometry.x', '$.geometry.y', '$.attributes.bearing', '$.attributes.delay']])
          OR list_bool_or([json_type(doc, '$.attributes.' || f) != 'NULL'
                           AND (json_type(doc, '$.attributes.' || f) NOT IN ('BIGINT', 'UBIGINT')
                                OR try_cast(doc ->> ('$.attributes.' || f) AS BIGINT) IS NULL
                                OR (f != 'lastupdate' AND try_cast(doc ->> ('$.attributes.' || f) AS INTEGER) IS NULL))
                           FOR f IN ['vtype', 'ltype', 'lineid', 'routeid', 'laststopid', 'finalstopid', 'lastupdate']])
        THEN 'mistyped'
    END AS fault
    FROM documents
)
SELECT file_name, fault,
       doc ->> '$.attributes.id' AS id,
       try_cast(doc ->> '$.attributes.vtype' AS INTEGER) AS vtype,
       try_cast(doc ->> '$.attributes.ltype' AS INTEGER) AS ltype,
       try_cast(doc ->> '$.geometry.y' AS DOUBLE) AS lat,
       try_cast(doc ->> '$.geometry.x' AS DOUBLE) AS lng,
       try_cast(doc ->> '$.attributes.bearing' AS DOUBLE) AS bearing,
       try_cast(doc ->> '$.attributes.lineid' AS INTEGER) AS lineid,
       doc ->> '$.attributes.linename' AS linename,
       try_cast(doc ->> '$.attributes.routeid' AS INTEGER) AS routeid,
       doc ->> '$.attributes.course' AS course,
       doc ->> '$.attributes.lf' AS lf,
       try_cast(doc ->> '$.attributes.delay' AS DOUBLE) AS delay,
       try_cast(doc ->> '$.attributes.laststopid' AS INTEGER) AS laststopid,
       try_cast(doc ->> '$.attributes.finalstopid' AS INTEGER) AS finalstopid,
       doc ->> '$.attributes.isinactive' AS isinactive,
       try_cast(doc ->> '$.attributes.lastupdate' AS BIGINT) AS lastupdate,
       doc ->> '$.attributes.globalid' AS globalid
FROM judged
