WITH lines AS (SELECT concat_ws('|', deck_id, board, card_id) AS line, copies FROM stored_deck_cards)
SELECT 'line_key' AS rule, line AS value, count(*) AS n_rows FROM lines GROUP BY line HAVING count(*) > 1
UNION ALL
SELECT 'copies_not_null', line, count(*) FROM lines WHERE copies IS NULL GROUP BY line
UNION ALL
SELECT 'source_url_unique', source_url, count(*) FROM stored_decks GROUP BY source_url HAVING count(source_url) > 1
UNION ALL
SELECT 'tag_source_allowed', source, count(*)
FROM stored_deck_tags WHERE source NOT IN ('raw', 'manual', 'model') GROUP BY source
UNION ALL
SELECT 'card_key', id, count(*) FROM card_dump GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'oracle_id_not_null', id, count(*) FROM card_dump WHERE oracle_id IS NULL GROUP BY id
