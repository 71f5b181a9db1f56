"""Column expressions for a deck's formats and lines. Each line is a struct of `name` and `count`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered from most to least restrictive.
RANKED_FORMATS = ("Standard", "Pioneer", "Modern", "Legacy", "Vintage")


def reduce_formats(
    formats: Column | str, ranked: Sequence[str] = RANKED_FORMATS
) -> Column:
    """Collapse multiple ranked formats into the most restrictive one, followed by any unranked formats."""
    unranked = F.filter(formats, lambda name: ~name.isin(*ranked))
    strictest = F.slice(F.array_intersect(F.lit(list(ranked)), formats), 1, 1)
    return F.coalesce(
        F.when(F.size(formats) - F.size(unranked) > 1, F.concat(strictest, unranked)),
        formats,
    )


def total(values: Column) -> Column:
    """Sum an integer array. Return 0 if it is empty, and null if the array or any element is null."""
    return F.aggregate(values, F.expr("0L"), lambda acc, x: acc + x)


def copies(lines_col: str) -> Column:
    """Sum the `count` field over all lines in `lines_col`."""
    return total(F.col(f"{lines_col}.count"))


def first_card_name(lines_col: str) -> Column:
    """Return the card name on the first line in `lines_col`, or null if there are no lines."""
    return F.expr(f"get({lines_col}, 0).name")


def count_main_deck_lines(lines_col: str, card_limit: str) -> Column:
    """Count the leading main-deck lines. A line is included if the running total before it is below `card_limit`."""
    return F.expr(
        f"""aggregate({lines_col}.count, named_struct('taken', 0, 'spent', 0L),
                      (s, n) -> IF(s.spent < {card_limit}, named_struct('taken', s.taken + 1, 'spent', s.spent + n), s),
                      s -> s.taken)"""
    )


def merge_cards(cards_col: str) -> Column:
    """Merge duplicate cards by summing their copies. `cards_col` must be a sorted array of (board, card_id, copies).

    Each run of duplicates is summed once, so this takes linear time. The last element of `starts` is the array size.
    """
    starts_sql = f"""filter(sequence(0, size({cards_col})),
                        i -> (get({cards_col}, i).card_id = get({cards_col}, i - 1).card_id
                              AND get({cards_col}, i).board = get({cards_col}, i - 1).board) IS NOT TRUE)"""
    merged_sql = f"""named_struct('board', {cards_col}[start].board, 'card_id', {cards_col}[start].card_id, 'copies',
                              aggregate(slice({cards_col}, start + 1, next - start), 0L, (n, card) -> n + card.copies))"""
    runs_sql = f"zip_with(slice(starts, 1, size(starts) - 1), slice(starts, 2, size(starts)), (start, next) -> {merged_sql})"
    return F.expr(f"transform(array({starts_sql}), starts -> {runs_sql})[0]")


def hash_term(name: Column | str, count: Column | str) -> Column:
    return F.concat_ws(":", name, count)


def content_hash(terms: Column | str) -> Column:
    """Return an order-independent SHA-256 hash of a deck's `hash_term` values."""
    return F.sha2(F.concat_ws(",", F.sort_array(terms)), 256)


def deck_id(url: Column | str) -> Column:
    """Derive a deterministic 128-bit id from the URL, so reloads and replays target the same rows."""
    return F.substring(F.sha2(url, 256), 1, 32)
