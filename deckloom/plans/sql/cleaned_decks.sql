WITH judged AS (
    SELECT *,
           ['Standard', 'Pioneer', 'Modern', 'Legacy', 'Vintage'] AS ranking,
           CASE WHEN len(decklist) = 0 THEN 'empty'
                WHEN formats && (SELECT list(name) FROM name_lists WHERE list_name = 'excluded_formats') THEN 'excluded'
                ELSE 'kept' END AS outcome
    FROM current_documents
    WHERE state = 'ok'
), kept AS (
    SELECT url,
           if(len([f FOR f IN formats IF f IN ranking]) > 1,
              [f FOR f IN ranking IF f IN formats][1:1] || [f FOR f IN formats IF f NOT IN ranking],
              formats) AS formats,
           phrase, len(decklist)::INTEGER AS main_lines, len(sideboard)::INTEGER AS side_lines
    FROM judged
    WHERE outcome = 'kept'
)
SELECT url, outcome, kept.* EXCLUDE (url)
FROM judged LEFT JOIN kept USING (url)
