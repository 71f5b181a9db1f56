WITH terms AS (
    SELECT deck_id,
           lower(regexp_replace(name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS name_key,
           name_key || ':' || coalesce(sum(copies), 0) AS term
    FROM stored_deck_cards LEFT JOIN cards USING (card_id)
    WHERE board = 'main'
    GROUP BY deck_id, name_key
)
SELECT deck_hash, min(deck_id) AS representative_deck_id, count(*) AS decks
FROM (SELECT deck_id, sha256(string_agg(term, ',' ORDER BY term)) AS deck_hash
      FROM terms GROUP BY deck_id HAVING count(term) = count(*))
GROUP BY deck_hash
