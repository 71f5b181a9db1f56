SELECT *, keyword IN (SELECT name FROM vocabularies WHERE vocabulary = 'keywords') AS is_known
FROM (SELECT face_id, unnest(keywords) AS keyword FROM entry_faces)
