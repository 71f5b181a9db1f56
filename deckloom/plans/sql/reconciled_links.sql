SELECT link_no, site, link,
       CASE WHEN marked AND saved THEN 'done'
            WHEN marked THEN 'requeue'
            WHEN saved THEN 'mark_processed'
            ELSE 'pending' END AS action,
       if(saved, 'processed', 'not processed') AS new_status
FROM (SELECT *,
             status IS NOT DISTINCT FROM 'processed' AS marked,
             EXISTS (SELECT 1 FROM scraped_decks WHERE url = link) AS saved
      FROM deck_links)
