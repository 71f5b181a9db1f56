SELECT id AS card_id, oracle_id, name,
       coalesce(layout, '') AS layout,
       coalesce(cmc, 0) AS cmc,
       coalesce(array_to_string(color_identity, ','), '') AS color_identity,
       name[1:2] IN ('A-', 'a-') AS is_variant,
       if(is_variant, oracle_id, NULL) AS base_oracle_id
FROM accepted_entries
QUALIFY row_number() OVER (PARTITION BY id ORDER BY entry_no) = 1
