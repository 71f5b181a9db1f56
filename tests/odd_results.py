"""Hand-computed expected results of the relational jobs on `odd_rows`, as (columns, filter, rows) tuples."""

import hashlib

from tests.odd_rows import DOCUMENTS

QUEEN = "Sparky, Goblin Queen"
LUMO = "Lumo, the Faithful"
ACTIONS = {
    13: "mark_processed",
    19: "done",
    20: "mark_processed",
    21: "requeue",
    22: "requeue",
    25: "requeue",
}
QUEUE = [20, *range(13, 4, -1), 24, 23, 17, 16, 15, 14, 18, 4, 3, 2, 1, 0]
STATES = ["ok"] * 13 + ["failed"] * 2 + ["malformed"] * 17
DISTINCT_DECKS = [
    ("faceless one:1,goblin scout:4,peak:10,spark:1,tin golem:2", 1, 1),
    ("peak:3", 2, 3),
    ("goblin scout:0,tin golem:1", 4, 1),
    ("a-tight dash:0,goblin scout:4", 5, 1),
    ("spark:4", 6, 2),
    ("a-tight dash:31,dusk // dawn:0,macready:1", 8, 1),
]

EXPECTED_RESULTS = {
    "reconciled_links": (
        "link_no action",
        "true",
        [(-7 * n, ACTIONS.get(n, "pending")) for n in range(26)],
    ),
    "site_progress": (
        "site links processed pending done_share all_links all_processed",
        "true",
        [
            ("source a", 17, 2, 15, 2 / 17, 26, 4),
            ("source b", 7, 1, 6, 1 / 7, 26, 4),
            ("source c", 1, 0, 1, 0.0, 26, 4),
            ("source d", 1, 1, 0, 1.0, 26, 4),
        ],
    ),
    "site_quotas": (
        "site quota",
        "true",
        [("source a", 10), ("source b", 7), ("source c", 2), ("source d", 1)],
    ),
    "fetch_queue": (
        "link_no round_no queue_pos",
        "true",
        [(-7 * n, int(n < 5), pos) for pos, n in enumerate(QUEUE)],
    ),
    "vocabularies": (
        "vocabulary name category parent_type",
        "true",
        [
            ("keywords", "Haste", "ability", None),
            ("keywords", "Scry", "action", None),
            ("types", "Basic", "supertype", None),
            *(("types", name, "type", None) for name in ("Creature", "Land")),
            *(
                ("types", name, "subtype", "Creature")
                for name in ("Goblin", "Elf", "Scry")
            ),
            ("types", "Golem", "subtype", "Artifact"),
        ],
    ),
    "cards": (
        "oracle_id name layout cmc color_identity is_variant base_oracle_id",
        "card_id IN ('goblin', 'golem', 'spark', 'tight', 'split', 'torn', 'late')",
        [
            ("o-goblin", "Goblin Scout", "", 1.0, "R", False, None),
            ("o-golem", "Tin Golem", "", 2.5, "U, R,X,U", False, None),
            ("o-spark", "Spark", "", 0.0, "G", False, None),
            ("o-tight", "A-Tight Dash", "", -1.0, "W", True, "o-tight"),
            ("o-split", "Dusk // Dawn", "", 4.0, "", False, None),
            ("o-late", "Accepted Later", "", 0.5, "", False, None),
        ],
    ),
    "card_faces": (
        "face_id name produced_mana artist image_art_crop image_large",
        "card_id IN ('goblin', 'peak', 'split', 'faceless', 'torn')",
        [
            ("goblin_0", "Goblin Scout", "", None, "goblin_0.jpg", "goblin_0.png"),
            ("goblin_1", "Back", "", None, None, None),
            ("peak_0", "Peak", "R,C", None, None, None),
            ("split_0", "Dusk", "", "Outer", None, None),
            ("split_1", "Dawn", "", "Inner", None, "split_1.png"),
            ("split_2", None, "", "Outer", None, None),
        ],
    ),
    "card_printings": (
        "printing_id language frame_effect full_art promo released_at",
        "card_id IN ('peak', 'spark4', 'foreign', 'torn')",
        [
            ("peak", "en", "a,b", False, False, None),
            ("spark4", "en", "", False, True, "2023-01-01"),
            ("foreign", "ja", "", False, False, None),
        ],
    ),
    "card_types": (
        "face_id type_value type_category",
        "true",
        [
            *(
                (f"{card}_0", "Creature", "type")
                for card in ("goblin", "golem", "tight", "mac", "pet")
            ),
            *((face, "Land", "type") for face in ("peak_0", "split_1")),
            *((face, "Elf", "subtype") for face in ("tight_0", "mac_0", "mac_0")),
            ("goblin_0", "Goblin", "subtype"),
            ("peak_0", "Basic", "supertype"),
        ],
    ),
    "card_keywords": (
        "face_id keyword",
        "true",
        [("goblin_0", "Haste"), ("goblin_0", "Haste"), ("split_0", "Scry")],
    ),
    "card_rejects": (
        "reason value occurrences card_name",
        "true",
        [
            ("skipped_card", "torn", 1, "Torn"),
            ("skipped_card", "late", 1, "Rejected First"),
            *(
                ("missing_type", word, 1, None)
                for word in ("Warrior", "Mountain", "Druid", "Extra", "Cat", "Aura")
            ),
            ("missing_type", "—", 2, None),
            ("missing_keyword", "haste", 1, None),
        ],
    ),
    "merged_cards": (
        "card_id name cmc action",
        "action != 'untouched'",
        [
            ("goblin", "Goblin Scout", 1.0, "ignored"),
            ("late", "Accepted Later", 0.5, "inserted"),
        ],
    ),
    "card_traits": (
        "card_id bucket colors types tribes",
        "card_id IN ('golem', 'foreign', 'faceless', 'tight', 'mac', 'late', 'split')",
        [
            ("golem", 2, ["U", "R", "U"], ["Creature", "Artifact"], ["Golem"]),
            ("foreign", 4, ["B"], ["Sorcery"], []),
            ("faceless", 7, [], [], []),
            ("tight", -1, ["W"], [], []),
            ("mac", 6, ["C"], ["Creature"], ["Elf", "Elf"]),
            ("late", 0, [], ["Enchantment"], []),
            ("split", 4, [], ["Sorcery"], []),
        ],
    ),
    "card_name_index": (
        "kind name_key card_id face_index",
        "name_key IN ('spark', 'dawn', 'only foreign printing', 'faceless one')",
        [
            ("card", "spark", "spark2", None),
            ("card", "faceless one", "faceless", None),
            ("face", "spark", "spark", 0),
            ("face", "dawn", "split", 1),
            ("face", "only foreign printing", "foreign", 0),
        ],
    ),
    "deck_labels": (
        "deck_id label source",
        "true",
        [
            (1, "Control", "manual"),
            (2, "Aggro", "raw"),
            (4, "Control", "raw"),
            (7, "Aggro", "manual"),
            (9, "Midrange", "raw"),
            (99, "Aggro", "raw"),
        ],
    ),
    "deck_feature_frame": (
        "deck_id cmc_0 dominant_type main_tribe label_index",
        "deck_id NOT BETWEEN 5 AND 8",
        [
            (1, 11.0, "Creature", "None", 2),
            (2, 3.0, "None", "None", 0),
            (3, 0.0, "None", "None", None),
            (4, 0.0, "Creature", "Golem", 2),
            (9, 3.0, "None", "None", 1),
            (10, 3.0, "None", "None", None),
        ],
    ),
    "current_documents": (
        "url fetch_id state",
        "true",
        list(zip(DOCUMENTS, range(100, 132), STATES, strict=True)),
    ),
    "cleaned_decks": (
        "url outcome formats phrase main_lines side_lines",
        "outcome != 'kept' OR size(formats) > 0",
        [
            ("plain", "kept", ["Modern"], "Red Rush", 2, 1),
            ("copy", "kept", ["Modern", "Casual"], "Red Rush", 2, 0),
            ("spellings", "kept", ["Modern"], "Elves", 6, 4),
            ("excluded", "excluded", None, None, None, None),
            *((url, "empty", None, None, None, None) for url in ("empty", "bare")),
        ],
    ),
    "deck_formats": (
        "url format_name is_ranked",
        "true",
        [
            *((url, "Modern", True) for url in ("plain", "copy", "spellings")),
            ("copy", "Casual", False),
        ],
    ),
    "deck_properties": (
        "url total_copies is_singleton is_only_lands has_companion",
        "is_only_lands OR has_companion OR url IN ('plain', 'shortened')",
        [
            ("plain", 24, False, False, False),
            ("companion", 4, False, False, True),
            ("companion in main", 1, True, False, True),
            ("shortened", 1, True, False, False),
            ("lands", 4294967294, True, True, False),
            *((url, 0, True, True, False) for url in ("empty", "bare")),
        ],
    ),
    "deck_leaders": (
        "url commander companion",
        "coalesce(commander, companion) IS NOT NULL",
        [
            *(
                (url, QUEEN, None)
                for url in (
                    "plain",
                    "spellings",
                    "unknown cards",
                    "excluded",
                    "empty",
                    "extra keys",
                )
            ),
            *((url, None, LUMO) for url in ("companion in main", "shortened")),
            ("companion", QUEEN, LUMO),
            ("unknown companion", QUEEN, "Zed of the Dusk"),
        ],
    ),
    "property_audit": (
        "outcome decks singleton singleton_commander singleton_companion",
        "true",
        [("kept", 10, 6, 3, 1), ("excluded", 1, 1, 1, 0), ("empty", 2, 2, 0, 0)],
    ),
    "normalized_lists": (
        "url board name copies",
        "lower(name) LIKE 'lumo%' OR url = 'spellings' AND lower(name) = 'spark'",
        [
            ("companion", "main", LUMO, 1),
            ("companion", "side", "lumo, the faithful", 1),
            ("companion in main", "main", LUMO, 0),
            ("shortened", "main", LUMO, 1),
            ("shortened", "side", "lumo", 1),
            ("spellings", "main", "Spark", 3),
            ("spellings", "main", "SPARK", 0),
        ],
    ),
    "deduplicated_decks": (
        "deck_hash representative_deck_id decks",
        "true",
        [
            (hashlib.sha256(terms.encode()).hexdigest(), deck_id, count)
            for terms, deck_id, count in DISTINCT_DECKS
        ],
    ),
    "deck_phrases": (
        "url phrase raw_phrase",
        "true",
        [
            ("plain", "Red Rush", "Red Rush"),
            ("copy", "Red Rush", None),
            ("spellings", "Elves", None),
            ("companion", "Empty", "Empty"),
            ("shortened", "Null lists", "Null lists"),
            ("unknown cards", None, " "),
            ("excluded", "red rush", "red rush"),
        ],
    ),
    "phrase_counts": (
        "phrase decks given_as_string phrase_rank",
        "true",
        [
            ("Red Rush", 2, 1, 1),
            ("Elves", 1, 0, 2),
            *((text, 1, 1, 2) for text in ("Empty", "Null lists", "red rush")),
        ],
    ),
    "mapped_tags": (
        "deck_id archetype_name source",
        "true",
        [
            *(
                (deck, tag, "raw")
                for deck in (1, 2)
                for tag in ("Aggro", "Aggro", "Burn")
            ),
            (5, "Control", "raw"),
            *((5, tag, "manual") for tag in ("Aggro", "Midrange")),
        ],
    ),
    "unmatched_phrases": (
        "deck_id phrase phrase_decks",
        "true",
        [(6, "Null lists", 1), (8, "red rush", 1)],
    ),
    "class_balance": (
        "label decks share",
        "true",
        [("Aggro", 2, 0.4), ("Control", 2, 0.4), ("Midrange", 1, 0.2)],
    ),
    "confusion_matrix": (
        "true_label predicted_label decks",
        "decks > 0",
        [("Aggro", "Aggro", 1), ("Control", "Midrange", 1)],
    ),
    "classification_report": (
        "entry precision_score recall_score f1_score support",
        "true",
        [
            ("Aggro", 1.0, 1.0, 1.0, 1),
            ("Midrange", 0.0, 0.0, 0.0, 0),
            ("Control", 0.0, 0.0, 0.0, 1),
            ("macro avg", 1 / 3, 1 / 3, 1 / 3, 2),
            *((entry, 0.5, 0.5, 0.5, 2) for entry in ("weighted avg", "accuracy")),
        ],
    ),
    "versioned_deck_stats": (
        "deck_id avg_cmc main_tribe dominant_type cmc_0 cmc_1 cmc_2 cmc_6 cmc_7_plus color_w color_u color_r",
        "true",
        [
            (1, 3.125, None, "Creature", 11, 4, 2, 0, 1, 0, 4, 6),
            *((deck, 0.0, None, None, 3, 0, 0, 0, 0, 0, 0, 0) for deck in (2, 9, 10)),
            (3, 0.0, None, None, 0, 0, 0, 0, 0, 0, 0, 0),
            (4, 2.5, "Golem", "Creature", 0, 0, 1, 0, 0, 0, 2, 1),
            (5, 1.0, "Goblin", "Creature", 0, 4, 0, 0, 0, 0, 0, 4),
            (6, 1.375, None, "Instant", 0, 1, 3, 0, 0, 0, 0, 4),
            (7, 0.0, None, "Instant", 4, 0, 0, 0, 0, 0, 0, 0),
            (8, -0.7656, "Elf", "Creature", 0, 0, 0, 1, 0, 31, 0, 0),
        ],
    ),
    "costliest_decks": ("place deck_id", "true", list(enumerate([1, 4, 6, 5, 2], 1))),
    "constraint_violations": (
        "rule value n_rows",
        "true",
        [
            ("line_key", "5|main|goblin", 2),
            ("copies_not_null", "5|main|tight", 1),
            ("source_url_unique", "plain", 2),
            ("tag_source_allowed", "Raw", 1),
            *(("card_key", card, 2) for card in ("goblin", "late")),
            *(("oracle_id_not_null", card, 1) for card in ("split", "late")),
        ],
    ),
    "orphans": (
        "relation missing_value n_rows",
        "true",
        [
            *(("line_deck", deck, 1) for deck in ("10", "11")),
            ("line_card", "unknown", 2),
            ("line_card", "torn", 1),
            ("tag_deck", "99", 1),
            ("tag_archetype", "aggro", 1),
        ],
    ),
}
