SELECT 'skipped_card' AS reason, id AS value, count(*) AS occurrences, arg_min(name, entry_no) AS card_name
FROM card_dump ANTI JOIN accepted_entries USING (entry_no)
GROUP BY id
UNION ALL
SELECT 'missing_type', word, count(*), NULL FROM type_words WHERE is_right AND category IS NULL GROUP BY word
UNION ALL
SELECT 'missing_keyword', keyword, count(*), NULL FROM keyword_mentions WHERE NOT is_known GROUP BY keyword
