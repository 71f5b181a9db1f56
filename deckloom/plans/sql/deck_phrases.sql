SELECT url, phrase, if(json_type(j, 'weak_archetype') = 'VARCHAR', j ->> 'weak_archetype', NULL) AS raw_phrase
FROM current_documents JOIN (SELECT DISTINCT fetch_id, try_cast(doc AS JSON) AS j FROM scraped_decks) USING (fetch_id)
WHERE state = 'ok' AND coalesce(phrase, raw_phrase) IS NOT NULL
