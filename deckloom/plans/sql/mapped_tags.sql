SELECT deck_id, unnest(mapping_tag) AS archetype_name, 'raw' AS source FROM stored_phrases
UNION ALL
SELECT deck_id, unnest(manual_tag), 'manual' FROM stored_phrases
