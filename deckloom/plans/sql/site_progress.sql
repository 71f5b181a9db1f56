SELECT site,
       count(*) AS links,
       count(*) FILTER (status = 'processed') AS processed,
       links - processed AS pending,
       processed / links AS done_share,
       (SELECT count(*) FROM deck_links) AS all_links,
       (SELECT count(*) FROM deck_links WHERE status = 'processed') AS all_processed
FROM deck_links
GROUP BY site
