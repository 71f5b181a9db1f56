SELECT deck_id, phrase, mapping_tag, manual_tag
FROM current_documents JOIN stored_decks ON source_url = url LEFT JOIN tag_mappings USING (phrase)
WHERE phrase IS NOT NULL
