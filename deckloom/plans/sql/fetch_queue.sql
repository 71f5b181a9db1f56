SELECT *, row_number() OVER (ORDER BY round_no NULLS LAST, site, link_no) - 1 AS queue_pos
FROM (SELECT link_no, site, link,
             (row_number() OVER (PARTITION BY site ORDER BY link_no) - 1) // nullif(quota, 0) AS round_no
      FROM deck_links JOIN site_quotas USING (site)
      WHERE status IS DISTINCT FROM 'processed')
