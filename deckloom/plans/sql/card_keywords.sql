SELECT face_id, keyword
FROM keyword_mentions
WHERE is_known
