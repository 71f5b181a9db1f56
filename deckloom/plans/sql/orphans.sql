SELECT relation, missing_value, count(*) AS n_rows
FROM (SELECT 'line_deck' AS relation, deck_id::VARCHAR AS missing_value
      FROM stored_deck_cards ANTI JOIN stored_decks USING (deck_id)
      UNION ALL
      SELECT 'line_card', card_id FROM stored_deck_cards ANTI JOIN cards USING (card_id)
      UNION ALL
      SELECT 'tag_deck', deck_id::VARCHAR FROM stored_deck_tags ANTI JOIN stored_decks USING (deck_id)
      UNION ALL
      SELECT 'tag_archetype', archetype_name FROM stored_deck_tags ANTI JOIN archetypes ON name = archetype_name)
WHERE missing_value IS NOT NULL
GROUP BY relation, missing_value
