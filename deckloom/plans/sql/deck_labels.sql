SELECT deck_id, archetype_name AS label, source
FROM stored_deck_tags JOIN archetypes ON name = archetype_name
WHERE deck_id IS NOT NULL AND NOT is_obsolete
  AND source IN ('manual', 'raw') AND name IN ('Aggro', 'Midrange', 'Control')
QUALIFY row_number() OVER (
    PARTITION BY deck_id ORDER BY source = 'raw', list_position(['Control', 'Midrange', 'Aggro'], name)) = 1
