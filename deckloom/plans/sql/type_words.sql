WITH sides AS (
    SELECT face_id, false AS is_right, regexp_extract(type_line, '^[^—]*') AS side FROM entry_faces
    UNION ALL
    SELECT face_id, true, regexp_extract(type_line, '(?s)—(.*)', 1) FROM entry_faces
)
SELECT face_id, is_right, word, category
FROM (SELECT face_id, is_right, unnest(regexp_extract_all(side, '[^\t-\r\x85\pZ]+')) AS word FROM sides)
LEFT JOIN vocabularies ON vocabulary = 'types' AND name = word AND is_right = (category = 'subtype')
