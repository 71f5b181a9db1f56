SELECT face_id, word AS type_value, category AS type_category
FROM type_words
WHERE category IS NOT NULL
