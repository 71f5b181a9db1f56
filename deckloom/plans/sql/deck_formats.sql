SELECT DISTINCT *, format_name IN ('Standard', 'Pioneer', 'Modern', 'Legacy', 'Vintage') AS is_ranked
FROM (SELECT url, unnest(formats) AS format_name FROM cleaned_decks)
