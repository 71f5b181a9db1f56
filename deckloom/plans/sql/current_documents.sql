WITH newest AS (
    SELECT url, fetch_id, doc, try_cast(doc AS JSON) AS j
    FROM scraped_decks
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
), judged AS (
    SELECT url, fetch_id,
           [coalesce(t, 'NULL') FOR t IN json_type(j, ['name', 'source', 'url', 'event', 'placement'])] AS texts,
           [coalesce(t, 'NULL') FOR t IN json_type(j, ['format', 'weak_archetype'])] AS lists,
           [coalesce(t, 'NULL') FOR t IN json_type(j, ['decklist', 'sideboard'])] AS boards,
           json_type(j, '$.format[*]') || json_type(j, '$.weak_archetype[*]') AS items,
           [line FOR line IN json_extract(j, '$.decklist[*]') || json_extract(j, '$.sideboard[*]')
                 IF (json_type(line, 'name') = 'VARCHAR' AND json_type(line, 'count') LIKE '%BIGINT'
                     AND try_cast(json_extract(line, 'count') AS INTEGER) IS NOT NULL) IS NOT TRUE] AS broken_lines,
           CASE WHEN doc IS NULL OR json_type(j) = 'NULL' THEN 'failed'
                WHEN json_type(j) = 'OBJECT' AND len(broken_lines) = 0
                     AND texts <@ ['NULL', 'VARCHAR'] AND lists <@ ['NULL', 'VARCHAR', 'ARRAY']
                     AND boards <@ ['NULL', 'ARRAY'] AND items <@ ['VARCHAR'] THEN 'ok'
                ELSE 'malformed' END AS state,
           if(state = 'ok', j, NULL) AS deck
    FROM newest
)
SELECT url, fetch_id, state,
       deck ->> 'name' AS name,
       deck ->> 'source' AS source,
       deck ->> 'event' AS event,
       deck ->> 'placement' AS placement,
       if(json_type(deck, 'format') = 'VARCHAR', [deck ->> 'format'], deck ->> '$.format[*]') AS formats,
       nullif(regexp_replace(if(json_type(deck, 'weak_archetype') = 'VARCHAR',
                                deck ->> 'weak_archetype', array_to_string(deck ->> '$.weak_archetype[*]', ' ')),
                             '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS phrase,
       [{name: line ->> 'name', count: (line ->> 'count')::INTEGER}
        FOR line IN json_extract(deck, '$.decklist[*]')] AS decklist,
       [{name: line ->> 'name', count: (line ->> 'count')::INTEGER}
        FOR line IN json_extract(deck, '$.sideboard[*]')] AS sideboard
FROM judged
