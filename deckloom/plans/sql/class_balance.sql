SELECT label, count(*) AS decks, decks / sum(decks) OVER () AS share
FROM deck_labels
WHERE deck_id IN (SELECT deck_id FROM stored_deck_cards WHERE board = 'main')
GROUP BY label
