"""End-to-end workflows: train a model from JSON files, and run all analyses on the stored feature table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deckloom.functions.draws import DEFAULT_SEED
from deckloom.ml.classifier import Classifier
from deckloom.ml.encoding import Encoding
from deckloom.ml.forest import NUM_TREES
from deckloom.ml.pca import PrincipalComponents
from deckloom.ml.stages import PROBABILITY_COLUMNS
from deckloom.operators import clusters
from deckloom.operators.reuse import materialize
from deckloom.plans import classify, datasets, explore, imports, stats, warehouse
from deckloom.session import run_in_parallel
from deckloom.sources.folders import exists
from deckloom.sources.inputs import SCHEMAS
from deckloom.sources.store import Store

# Maps each input subfolder to its import job.
IMPORTS = {
    "term_lists": imports.import_term_lists,
    "card_dump": imports.import_card_dump,
    "deck_maps": imports.import_deck_maps,
    "tag_mappings": imports.import_tag_mappings,
    "name_lists": imports.import_name_lists,
    "archetypes": imports.import_archetypes,
}


def json_files_to_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    trees: int = NUM_TREES,
    max_training_decks: int | None = None,
) -> DataFrame:
    """Import JSON files, rebuild the warehouse, train a random forest and classify every deck.

    Input files are read from the subfolders term_lists, card_dump, deck_maps, tag_mappings, name_lists, archetypes
    and, optionally, images. The model is saved as `models/archetype_forest`, and its test metrics under `forest/`.
    """
    store = Store(spark, output_dir)
    run_in_parallel(
        partial(job, spark, f"{input_dir}/{folder}", store.root)
        for folder, job in IMPORTS.items()
    )
    if exists(spark, f"{input_dir}/images"):
        imports.import_image_listing(spark, f"{input_dir}/images", store.root)
    else:
        store.replace("image_files", spark.createDataFrame([], SCHEMAS["image_files"]))
    warehouse.warehouse_rebuild(spark, store.root, store.root)

    decks = _build_features_with_split(store.read("deck_stats"), store.root)
    forest_model = Classifier.fit(
        "RandomForest", decks.where("split = 'train'"), max_training_decks, trees=trees
    )
    predictions, _ = run_in_parallel(
        [
            partial(
                classify.predict_if_trained,
                forest_model,
                decks,
                "deck_id",
                "avg_cmc",
                "label",
                "split",
            ),
            partial(
                store.publish,
                "models/archetype_forest",
                partial(forest_model.save, spark),
            ),
        ]
    )
    store.replace_all(
        {
            f"forest/{name}": df
            for name, df in classify.build_holdout_tables(predictions).items()
        }
    )
    deck_predictions = store.read("decks").join(predictions, "deck_id")
    return deck_predictions.selectExpr(
        "source_url AS url", "deck_hash", "avg_cmc", "label", "split", "predicted"
    )


def stored_stats_analysis(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature table for the stored decks, then run `analyze_stored_stats` on it."""
    store = Store(spark, output_dir)
    stats.deck_stats_build(spark, input_dir, store.root)
    return analyze_stored_stats(spark, input_dir, store.root)


def analyze_stored_stats(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Run classification, clustering and PCA on the output folder's feature table, without reading card-level rows.

    The input folder needs only tags and archetypes. The classifier's test metrics, the cluster summary and the
    explained variance are written under `analysis/`.
    """
    store = Store(spark, output_dir)
    decks = _build_features_with_split(
        store.read(datasets.STORED_STATS_PATH), input_dir
    )
    encoding = Encoding.fit(decks)
    logistic_model, clustered_decks, pca_model = run_in_parallel(
        [
            partial(Classifier.fit, "LogReg", decks.where("split = 'train'")),
            partial(
                explore.with_clusters, decks, encoding, explore.CLUSTERS, DEFAULT_SEED
            ),
            partial(PrincipalComponents.fit, decks, encoding),
        ]
    )
    base_columns = ("deck_id", "label", "split")
    analysis_columns = ("cluster", "sq_distance", "pc1", "pc2")
    projected_decks = clustered_decks.select("*", *pca_model.scores(encoding))
    results = classify.predict_if_trained(
        logistic_model, projected_decks, *base_columns, *analysis_columns
    )
    tables = {
        **classify.build_holdout_tables(results),
        "cluster_summary": clusters.summarize_clusters(results),
        "explained_variance": explore.variance_table(spark, pca_model),
    }
    store.replace_all({f"analysis/{name}": df for name, df in tables.items()})
    return results.select(
        *base_columns, "predicted", *PROBABILITY_COLUMNS, *analysis_columns
    )


def _build_features_with_split(deck_stats: DataFrame, input_dir: str) -> DataFrame:
    """Build features and labels for all decks in a statistics table, and assign each labeled deck to a split."""
    return classify.split_labelled(
        materialize(
            datasets.with_labels(datasets.stats_to_features(deck_stats), input_dir)
        )
    )
