SELECT * EXCLUDE (face_ids) REPLACE (coalesce(nullif(oracle_id, ''), face_ids[1]) AS oracle_id)
FROM (SELECT *, list_distinct([face.oracle_id FOR face IN card_faces IF face.oracle_id <> '']) AS face_ids
      FROM card_dump) AS entry
WHERE entry.oracle_id <> '' OR len(face_ids) = 1
