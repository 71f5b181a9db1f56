SELECT id AS card_id, oracle_id, name, coalesce(cmc, 0) AS cmc,
       CASE WHEN is_new THEN 'inserted'
            WHEN bool_or(is_new) OVER (PARTITION BY id) THEN 'ignored'
            ELSE 'untouched' END AS action
FROM (SELECT *, dump_date = (SELECT max(dump_date) FROM card_dump) AS is_new FROM accepted_entries)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY is_new, entry_no) = 1
