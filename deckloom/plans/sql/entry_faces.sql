SELECT entry_no, id || '_0' AS face_id, id AS card_id, 0 AS face_index, name, mana_cost, type_line, oracle_text,
       power, toughness, loyalty, produced_mana, keywords, artist
FROM accepted_entries
WHERE card_faces IS NULL
UNION ALL
SELECT entry_no, id || '_' || (place - 1), id, (place - 1)::INTEGER, face.name, face.mana_cost, face.type_line,
       face.oracle_text, face.power, face.toughness, face.loyalty, face.produced_mana, face.keywords,
       coalesce(face.artist, artist)
FROM (SELECT entry_no, id, artist, unnest(card_faces) AS face, generate_subscripts(card_faces, 1) AS place
      FROM accepted_entries)
