WITH fronts AS (
    SELECT card_id, cmc,
           [regexp_replace(c, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            FOR c IN string_split(color_identity, ',')] AS letters,
           regexp_split_to_array(coalesce(type_line, ''), '[\t-\r\x85\pZ][—-][\t-\r\x85\pZ]') AS pieces
    FROM cards LEFT JOIN (SELECT card_id, type_line FROM card_faces WHERE face_index = 0) USING (card_id)
)
SELECT card_id, cmc,
       least(round_even(cmc, 0), 7)::INTEGER AS bucket,
       [c FOR c IN letters IF c IN ('W', 'U', 'B', 'R', 'G', 'C')] AS colors,
       [t FOR t IN ['Creature', 'Instant', 'Sorcery', 'Artifact', 'Enchantment', 'Planeswalker', 'Land']
          IF list_contains(regexp_extract_all(pieces[1], '[^\t-\r\x85\pZ]+'), t)] AS types,
       if(list_contains(types, 'Creature'),
          regexp_extract_all(coalesce(pieces[2], ''), '[^\t-\r\x85\pZ]+'), []) AS tribes
FROM fronts
