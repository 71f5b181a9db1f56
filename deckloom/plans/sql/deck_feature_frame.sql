SELECT deck_id, avg_cmc,
       COLUMNS('^(cmc|color)_')::DOUBLE,
       coalesce(dominant_type, 'None') AS dominant_type,
       coalesce(main_tribe, 'None') AS main_tribe,
       label,
       CASE label WHEN 'Aggro' THEN 0 WHEN 'Midrange' THEN 1 WHEN 'Control' THEN 2 END AS label_index
FROM deck_stats LEFT JOIN deck_labels USING (deck_id)
