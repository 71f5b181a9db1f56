WITH classes(name, priority) AS (VALUES ('Control', 1), ('Midrange', 2), ('Aggro', 3)),
guesses AS (
    SELECT deck_id, arg_min(name, priority) AS guess
    FROM stored_deck_tags JOIN classes ON name = archetype_name
    WHERE source = 'model'
    GROUP BY deck_id
)
SELECT actual.name AS true_label, guessed.name AS predicted_label,
       (SELECT count(*) FROM deck_labels JOIN guesses USING (deck_id)
        WHERE label = actual.name AND guess = guessed.name) AS decks
FROM classes AS actual, classes AS guessed
