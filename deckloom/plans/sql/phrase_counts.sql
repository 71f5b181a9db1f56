SELECT phrase, count(*) AS decks, count(raw_phrase) AS given_as_string, rank() OVER (ORDER BY decks DESC) AS phrase_rank
FROM deck_phrases
WHERE phrase IS NOT NULL
GROUP BY phrase
