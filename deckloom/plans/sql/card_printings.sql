SELECT id AS printing_id, id AS card_id, set_code, collector_number,
       coalesce(lang, 'en') AS language, rarity, frame,
       coalesce(array_to_string(frame_effects, ','), '') AS frame_effect,
       coalesce(full_art, false) AS full_art,
       coalesce(promo, false) AS promo,
       border_color, watermark, released_at, artist
FROM accepted_entries
QUALIFY row_number() OVER (PARTITION BY id ORDER BY entry_no) = 1
