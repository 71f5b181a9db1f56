WITH listed AS (
    SELECT coalesce(list(name) FILTER (list_name = 'basic_lands'), []) AS lands,
           coalesce(list(name) FILTER (list_name = 'companions'), []) AS companions
    FROM name_lists
)
SELECT url,
       coalesce(list_sum([line.count FOR line IN decklist]), 0)::BIGINT AS total_copies,
       [line.name FOR line IN decklist IF line.count > 1] <@ lands AS is_singleton,
       [line.name FOR line IN decklist] <@ lands AS is_only_lands,
       [decklist[1].name, sideboard[1].name] && companions AS has_companion
FROM current_documents, listed
WHERE state = 'ok'
