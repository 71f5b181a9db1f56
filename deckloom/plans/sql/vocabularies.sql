WITH lists(priority, list_name, vocabulary, category, parent_type) AS (
    VALUES (1, 'keyword-abilities', 'keywords', 'ability', NULL),
           (2, 'keyword-actions', 'keywords', 'action', NULL),
           (3, 'ability-words', 'keywords', 'word', NULL),
           (4, 'supertypes', 'types', 'supertype', NULL),
           (5, 'card-types', 'types', 'type', NULL),
           (6, 'artifact-types', 'types', 'subtype', 'Artifact'),
           (7, 'battle-types', 'types', 'subtype', 'Battle'),
           (8, 'creature-types', 'types', 'subtype', 'Creature'),
           (9, 'enchantment-types', 'types', 'subtype', 'Enchantment'),
           (10, 'land-types', 'types', 'subtype', 'Land'),
           (11, 'planeswalker-types', 'types', 'subtype', 'Planeswalker'),
           (12, 'spell-types', 'types', 'subtype', 'Spell')
)
SELECT vocabulary, term AS name, category, parent_type
FROM term_lists JOIN lists USING (list_name)
QUALIFY row_number() OVER (PARTITION BY vocabulary, term ORDER BY priority) = 1
