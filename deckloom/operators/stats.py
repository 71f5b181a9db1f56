"""Per-deck statistics: average cost, cost curve, colour counts, dominant type and main tribe."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckloom.functions.cards import COLORS, SPELL_TYPES, MAX_COST_BUCKET
from deckloom.operators.skew import Lookup

FEATURES_VERSION = "v1"
CURVE_COLUMNS = (
    *(f"cmc_{bucket}" for bucket in range(MAX_COST_BUCKET)),
    f"cmc_{MAX_COST_BUCKET}_plus",
)
COLOR_COLUMNS = tuple(f"color_{letter.lower()}" for letter in COLORS)
STAT_COLUMNS = (
    "avg_cmc",
    "main_tribe",
    "dominant_type",
    *CURVE_COLUMNS,
    *COLOR_COLUMNS,
)
NUMERIC_FEATURES = ("avg_cmc", *CURVE_COLUMNS, *COLOR_COLUMNS)
CATEGORICAL_FEATURES = ("dominant_type", "main_tribe")

_TYPE_COLUMNS = tuple(f"type_{name.lower()}" for name in SPELL_TYPES)
# SQL expressions for the contribution of one copy of a card to each deck total.
_WEIGHT_EXPRESSIONS = {
    "spell_cost": "IF(array_contains(types, 'Land'), 0D, cmc)",
    "spells": "int(NOT array_contains(types, 'Land'))",
    **{
        column: f"int(bucket = {bucket})" for bucket, column in enumerate(CURVE_COLUMNS)
    },
    **{
        column: f"size(filter(colors, c -> c = '{letter}'))"
        for letter, column in zip(COLORS, COLOR_COLUMNS)
    },
    **{
        column: f"int(array_contains(types, '{name}'))"
        for name, column in zip(SPELL_TYPES, _TYPE_COLUMNS)
    },
}


def card_weights(traits: DataFrame) -> Lookup:
    """Precompute a lookup of numeric weights from card traits, so each deck line only needs multiplications."""
    return Lookup.of(
        traits.selectExpr(
            "card_id",
            "tribes",
            *(f"{expr} AS {name}" for name, expr in _WEIGHT_EXPRESSIONS.items()),
        )
    )


def deck_stats(
    lines_df: DataFrame,
    weights: Lookup,
    deck_col: str = "deck_id",
    min_tribe_share: float = 0.5,
) -> DataFrame:
    """Compute one row of `STAT_COLUMNS` per deck from main-deck lines (deck, card_id, copies) and `card_weights`.

    Unknown cards contribute nothing, but their deck still gets a row. Lands count towards the curve but not the
    average cost. The most frequent tribe is the main tribe if it has at least `min_tribe_share` of all tribe mentions.

    All totals are sums that are partially aggregated before the shuffle, so large decks do not cause skew. Tribes
    are summed in a second pass over fewer columns, which is cheaper than shuffling every total once per deck and
    tribe. Lines that are bucketed by deck are not shuffled at all.
    """
    lines_df = lines_df.selectExpr(
        deck_col, "card_id", "bigint(coalesce(copies, 0)) AS copies"
    )
    if not weights.is_small:
        # Pre-aggregate before the shuffle join, since salting cannot split rows with the same deck and card.
        lines_df = lines_df.groupBy(deck_col, "card_id").agg(
            F.sum("copies").alias("copies")
        )
    lines_df = weights.join(lines_df, "card_id", F.col(deck_col))
    totals_df = lines_df.groupBy(deck_col).agg(
        *(F.expr(f"coalesce(sum(copies * {c}), 0) AS {c}") for c in _WEIGHT_EXPRESSIONS)
    )
    main_tribes_df = (
        lines_df.selectExpr(deck_col, "copies", "explode(tribes) AS tribe")
        .groupBy(deck_col, "tribe")
        .agg(F.expr("sum(copies) AS mentions"))
        .groupBy(deck_col)
        .agg(
            F.expr("min(struct(-mentions AS lead, tribe)) AS top"),
            F.expr("sum(mentions) AS mentions"),
        )
        .where(f"mentions > 0 AND -top.lead >= {min_tribe_share} * mentions")
        .selectExpr(deck_col, "top.tribe AS main_tribe")
    )
    type_counts_sql = ", ".join(_TYPE_COLUMNS)
    type_cases = " ".join(
        f"WHEN {column} THEN '{name}'"
        for name, column in zip(SPELL_TYPES, _TYPE_COLUMNS)
    )
    return totals_df.join(main_tribes_df, deck_col, "left").selectExpr(
        deck_col,
        "IF(spells > 0, bround(spell_cost / spells, 4), 0D) AS avg_cmc",
        "main_tribe",
        f"""IF(greatest({type_counts_sql}) = 0 AND least({type_counts_sql}) = 0, NULL,
               CASE greatest({type_counts_sql}) {type_cases} END) AS dominant_type""",
        *CURVE_COLUMNS,
        *COLOR_COLUMNS,
    )


def get_affected_deck_ids(new_lines_df: DataFrame) -> DataFrame:
    """Return the distinct IDs of the decks whose statistics are affected by the new lines."""
    return new_lines_df.select("deck_id").distinct()


def with_audit_columns(stats_df: DataFrame) -> DataFrame:
    """Add the `features_version` and `generated_at` audit columns."""
    return stats_df.selectExpr(
        "*",
        f"'{FEATURES_VERSION}' AS features_version",
        "current_timestamp() AS generated_at",
    )


def to_features(stats_df: DataFrame) -> DataFrame:
    """Convert statistics to model features, casting numbers to double and filling nulls with 0 or 'None'."""
    return stats_df.selectExpr(
        f"* EXCEPT ({', '.join(STAT_COLUMNS)})",
        *(f"double(coalesce({name}, 0)) AS {name}" for name in NUMERIC_FEATURES),
        *(f"coalesce({name}, 'None') AS {name}" for name in CATEGORICAL_FEATURES),
    )


def rank_by_avg_cost(stats_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` decks with the highest average cost, with their rank in `place`."""
    order_by = (F.desc("avg_cmc"), "deck_id")
    rank = F.row_number().over(Window.orderBy(*order_by)).alias("place")
    return (
        stats_df.orderBy(*order_by)
        .limit(top_n)
        .select(rank, "deck_id", "avg_cmc", "dominant_type", "main_tribe")
    )
