SELECT 'card' AS kind,
       lower(regexp_replace(name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS name_key,
       card_id, NULL::INTEGER AS face_index
FROM cards JOIN card_printings USING (card_id)
WHERE NOT promo AND NOT full_art AND language = 'en'
QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY coalesce(released_at, '') DESC, card_id) = 1
UNION ALL
SELECT 'face',
       lower(regexp_replace(name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS name_key,
       card_id, face_index
FROM card_faces
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY card_id, face_index) = 1
