SELECT face_id, card_id, face_index, name, mana_cost, type_line, oracle_text, power, toughness, loyalty,
       coalesce(array_to_string(produced_mana, ','), '') AS produced_mana,
       artist,
       (SELECT file_name FROM image_files WHERE file_name = face_id || '.jpg') AS image_art_crop,
       (SELECT file_name FROM image_files WHERE file_name = face_id || '.png') AS image_large
FROM entry_faces
QUALIFY row_number() OVER (PARTITION BY face_id ORDER BY entry_no) = 1
