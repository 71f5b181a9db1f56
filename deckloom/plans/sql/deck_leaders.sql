SELECT url,
       arg_min(listed.name, (pos, listed.name)) FILTER (list_name = 'commanders') AS commander,
       min(listed.name) FILTER (list_name = 'companions') AS companion
FROM (SELECT url, unnest([decklist[1].name, sideboard[1].name]) AS probe FROM current_documents WHERE state = 'ok')
LEFT JOIN name_lists AS listed ON probe <> '' AND contains(lower(listed.name), lower(probe))
GROUP BY url
