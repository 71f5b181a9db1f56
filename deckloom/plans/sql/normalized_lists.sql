WITH listed AS (
    SELECT url, companion, decklist, sideboard
    FROM current_documents JOIN deck_leaders USING (url)
    WHERE len(decklist) > 0
), merged AS (
    SELECT url, companion, board,
           regexp_replace(line.name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS name,
           sum(line.count)::BIGINT AS copies
    FROM (SELECT url, companion, 'main' AS board, unnest(decklist) AS line FROM listed
          UNION ALL
          SELECT url, companion, 'side', unnest(sideboard) FROM listed)
    GROUP BY ALL
)
SELECT url, board, name, copies FROM merged WHERE board = 'main' OR name IS DISTINCT FROM companion
UNION ALL
SELECT url, 'main', companion, 1
FROM listed
WHERE companion IS NOT NULL AND url NOT IN (SELECT url FROM merged WHERE board = 'main' AND name = companion)
