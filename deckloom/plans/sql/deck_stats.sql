WITH lines AS (
    SELECT deck_id, coalesce(copies, 0)::BIGINT AS n, cmc, bucket, colors, types, tribes
    FROM stored_deck_cards LEFT JOIN card_traits USING (card_id)
    WHERE board = 'main'
), leading_types AS (
    SELECT deck_id, kind AS dominant_type
    FROM (SELECT deck_id, n, unnest(types) AS kind FROM lines)
    WHERE kind <> 'Land'
    GROUP BY deck_id, kind
    HAVING sum(n) > 0
    QUALIFY row_number() OVER (
        PARTITION BY deck_id
        ORDER BY sum(n) DESC,
                 list_position(['Creature', 'Instant', 'Sorcery', 'Artifact', 'Enchantment', 'Planeswalker'], kind)) = 1
), leading_tribes AS (
    SELECT deck_id, tribe AS main_tribe
    FROM (SELECT deck_id, n, unnest(tribes) AS tribe FROM lines)
    GROUP BY deck_id, tribe
    QUALIFY row_number() OVER (PARTITION BY deck_id ORDER BY sum(n) DESC, tribe) = 1
        AND sum(sum(n)) OVER (PARTITION BY deck_id) BETWEEN 1 AND 2 * sum(n)
)
SELECT deck_id,
       coalesce(round_even(10000 * sum(n * cmc) FILTER (NOT list_contains(types, 'Land'))
                           / nullif(sum(n) FILTER (NOT list_contains(types, 'Land')), 0), 0) / 10000, 0) AS avg_cmc,
       main_tribe,
       dominant_type,
       coalesce(sum(n) FILTER (bucket = 0), 0)::BIGINT AS cmc_0,
       coalesce(sum(n) FILTER (bucket = 1), 0)::BIGINT AS cmc_1,
       coalesce(sum(n) FILTER (bucket = 2), 0)::BIGINT AS cmc_2,
       coalesce(sum(n) FILTER (bucket = 3), 0)::BIGINT AS cmc_3,
       coalesce(sum(n) FILTER (bucket = 4), 0)::BIGINT AS cmc_4,
       coalesce(sum(n) FILTER (bucket = 5), 0)::BIGINT AS cmc_5,
       coalesce(sum(n) FILTER (bucket = 6), 0)::BIGINT AS cmc_6,
       coalesce(sum(n) FILTER (bucket = 7), 0)::BIGINT AS cmc_7_plus,
       coalesce(sum(n * len([c FOR c IN colors IF c = 'W'])), 0)::BIGINT AS color_w,
       coalesce(sum(n * len([c FOR c IN colors IF c = 'U'])), 0)::BIGINT AS color_u,
       coalesce(sum(n * len([c FOR c IN colors IF c = 'B'])), 0)::BIGINT AS color_b,
       coalesce(sum(n * len([c FOR c IN colors IF c = 'R'])), 0)::BIGINT AS color_r,
       coalesce(sum(n * len([c FOR c IN colors IF c = 'G'])), 0)::BIGINT AS color_g,
       coalesce(sum(n * len([c FOR c IN colors IF c = 'C'])), 0)::BIGINT AS color_c
FROM lines LEFT JOIN leading_types USING (deck_id) LEFT JOIN leading_tribes USING (deck_id)
GROUP BY deck_id, main_tribe, dominant_type
