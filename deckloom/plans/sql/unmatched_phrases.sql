SELECT deck_id, phrase, count(*) OVER (PARTITION BY phrase) AS phrase_decks
FROM stored_phrases
WHERE mapping_tag IS NULL AND manual_tag IS NULL
