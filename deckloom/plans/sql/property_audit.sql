SELECT outcome, count(*) AS decks,
       count(*) FILTER (is_singleton) AS singleton,
       count(commander) FILTER (is_singleton AND NOT has_companion AND NOT is_only_lands) AS singleton_commander,
       count(*) FILTER (is_singleton AND has_companion) AS singleton_companion
FROM cleaned_decks JOIN deck_properties USING (url) JOIN deck_leaders USING (url)
GROUP BY outcome
