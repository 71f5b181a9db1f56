"""Check each relational job against its reference SQL and, for edge-case inputs, against hand-computed results."""

import pytest

from deckloom.operators.reuse import materialize
from deckloom.plans import catalog, crawl, datasets, decks, quality, stats, tags
from tests.helpers import assert_same_rows, run_statement
from tests.odd_results import EXPECTED_RESULTS

JOBS = {
    "reconciled_links": crawl.crawl_resume,
    "site_progress": crawl.crawl_progress,
    "site_quotas": crawl.crawl_site_quotas,
    "fetch_queue": crawl.crawl_fetch_queue,
    "vocabularies": catalog.vocabulary_load,
    "cards": catalog.cards_load,
    "card_faces": catalog.card_faces_load,
    "card_printings": catalog.card_printings_load,
    "card_types": catalog.card_types_load,
    "card_keywords": catalog.card_keywords_load,
    "card_rejects": catalog.card_load_rejects,
    "merged_cards": catalog.cards_merge_new_dump,
    "card_traits": datasets.card_traits,
    "card_name_index": datasets.card_name_index,
    "deck_labels": datasets.deck_label_choice,
    "deck_feature_frame": datasets.deck_feature_frame,
    "current_documents": decks.deck_docs_parse,
    "cleaned_decks": decks.decks_clean,
    "deck_formats": decks.deck_formats_load,
    "deck_properties": decks.deck_properties,
    "deck_leaders": decks.deck_commanders,
    "property_audit": decks.deck_property_audit,
    "normalized_lists": decks.deck_lists_normalize,
    "deduplicated_decks": decks.decks_deduplicate,
    "deck_phrases": tags.deck_phrases,
    "phrase_counts": tags.archetype_phrase_counts,
    "mapped_tags": tags.deck_archetypes_load,
    "unmatched_phrases": tags.archetypes_unmatched,
    "class_balance": tags.class_balance,
    "confusion_matrix": tags.model_confusion_matrix,
    "classification_report": tags.model_classification_report,
    "versioned_deck_stats": stats.deck_stats_build,
    "costliest_decks": stats.deck_stats_top_cost,
    "constraint_violations": quality.store_validate_constraints,
    "orphans": quality.store_find_orphans,
}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql_and_hand_computed_rows(
    spark, input_dir, odd_dir, name
):
    expected = run_statement(input_dir, name)
    assert expected
    result_df = materialize(JOBS[name](spark, input_dir))
    assert_same_rows(result_df, expected)
    if input_dir == odd_dir:
        columns, condition, rows = EXPECTED_RESULTS[name]
        hand_computed_rows = [
            dict(zip(columns.split(), row, strict=True)) for row in rows
        ]
        assert_same_rows(
            result_df.where(condition).select(*columns.split()), hand_computed_rows
        )
