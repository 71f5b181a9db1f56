"""Manage the crawl frontier: link status, per-site fetch quotas and the fetch queue."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckloom.functions.text import string_array_literal
from deckloom.operators.partitions import get_shuffle_partitions, with_row_index
from deckloom.operators.reuse import materialize_with_metrics
from deckloom.operators.skew import SALT_BUCKETS_PER_PARTITION

STATUS_PROCESSED = "processed"
STATUS_PENDING = "not processed"
NO_LINK = "No Link"
FETCH_SLOTS = 20
MAX_SLOTS_PER_SITE = 10

# Only an exact match counts as processed; null and other spellings are treated as pending.
IS_PROCESSED = f"(status <=> '{STATUS_PROCESSED}')"


def reconcile(links: DataFrame, results: DataFrame) -> DataFrame:
    """Add `action` and `new_status` to each link based on whether its url appears in `results`.

    Null and placeholder links are hot keys, so they are salted by `link_no` to spread them across all partitions.
    """
    num_salts = f"IF(link != '{NO_LINK}', 1, {SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(links.sparkSession)})"
    saved_links = results.selectExpr("url AS link").distinct()
    saved_links = saved_links.selectExpr(
        "link", f"explode(sequence(0, {num_salts} - 1)) AS slice", "true AS saved"
    )
    salted_links = links.withColumn(
        "slice", F.expr(f"pmod(hash(link_no), {num_salts})")
    )
    return salted_links.join(saved_links, ["link", "slice"], "left").selectExpr(
        *links.columns,
        f"""CASE WHEN saved THEN IF({IS_PROCESSED}, 'done', 'mark_processed')
                 ELSE IF({IS_PROCESSED}, 'requeue', 'pending') END AS action""",
        f"IF(saved, '{STATUS_PROCESSED}', '{STATUS_PENDING}') AS new_status",
    )


def apply_status_updates(reconciled: DataFrame) -> DataFrame:
    """Replace `status` with `new_status` and drop the reconciliation columns."""
    return reconciled.withColumn("status", F.col("new_status")).drop(
        "action", "new_status"
    )


def outcomes(links: DataFrame, results: DataFrame, error_pages: DataFrame) -> DataFrame:
    """Return the `outcome` of each distinct link from `results`, falling back to 'error' or 'no_page'."""
    return (
        links.where("link IS NOT NULL")
        .selectExpr("link AS url")
        .distinct()
        .join(results, "url", "left")
        .join(error_pages.selectExpr("url", "'error' AS failure"), "url", "left")
        .selectExpr(
            "url AS link",
            "coalesce(outcome, failure, 'no_page') AS outcome",
            f"IF(outcome IS NULL, '{STATUS_PENDING}', '{STATUS_PROCESSED}') AS status",
            "main_copies",
            "side_copies",
        )
    )


def summarize_progress(links: DataFrame) -> DataFrame:
    """Count total, processed and pending links per site, alongside the totals across all sites."""
    site_counts = links.groupBy("site").agg(
        F.expr("count(*) AS links"), F.expr(f"count_if({IS_PROCESSED}) AS processed")
    )
    totals = site_counts.selectExpr(
        "struct(sum(links) AS all_links, sum(processed) AS all_processed)"
    ).scalar()
    return site_counts.withColumn("totals", totals).selectExpr(
        "site",
        "links",
        "processed",
        "links - processed AS pending",
        "processed / links AS done_share",
        "totals.*",
    )


def allocate_quotas(
    links: DataFrame,
    total_slots: int = FETCH_SLOTS,
    max_per_site: int = MAX_SLOTS_PER_SITE,
) -> DataFrame:
    """Return (site, pending, quota), allocating fetch slots in proportion to backlog, capped at `max_per_site`.

    Uses the largest remainder method: each site first gets the integer part of its share. Leftover slots are then
    assigned round-robin by descending remainder, by taking the top-ranked (turn, site) candidates. Integer
    arithmetic keeps the remainders exact.
    """
    pending_counts = links.groupBy("site").agg(
        F.expr(f"count_if(NOT {IS_PROCESSED}) AS pending")
    )
    sites, totals = materialize_with_metrics(pending_counts, backlog=F.sum("pending"))
    if not totals["backlog"]:
        return sites.withColumn("quota", F.lit(0))
    shares = sites.selectExpr(
        "*",
        f"least(pending * {total_slots} DIV {totals['backlog']}, {max_per_site}) AS whole",
        f"pending * {total_slots} % {totals['backlog']} AS remainder",
    )
    sites_below_cap = shares.where(f"whole < {max_per_site}")
    candidates = sites_below_cap.selectExpr(
        "*", f"explode(sequence(1, {max_per_site} - whole)) AS turn"
    )
    sort_cols = ("turn", F.desc("remainder"), "site")
    top_candidates = (
        candidates.orderBy(*sort_cols)
        .limit(total_slots)
        .withColumn("place", F.row_number().over(Window.orderBy(*sort_cols)))
    )
    leftover_slots = shares.selectExpr(f"{total_slots} - sum(whole)").scalar()
    extra_allocations = (
        top_candidates.where(F.col("place") <= leftover_slots)
        .groupBy("site")
        .agg(F.count("*").alias("dealt"))
    )
    return shares.join(extra_allocations, "site", "left").selectExpr(
        "site", "pending", "int(whole + coalesce(dealt, 0)) AS quota"
    )


def fetch_queue(
    links: DataFrame,
    total_slots: int = FETCH_SLOTS,
    max_per_site: int = MAX_SLOTS_PER_SITE,
) -> DataFrame:
    """Return pending links with `round_no` and `queue_pos`, scheduled round-robin weighted by site quota.

    A link's position is computed from its index within its site and the backlogs of the sites with a quota (at
    most `total_slots` sites). Links from other sites are indexed last and use that index as their position.
    """
    active_sites = sorted(
        allocate_quotas(links, total_slots, max_per_site).where("quota > 0").collect()
    )
    pending = links.where(f"NOT {IS_PROCESSED}").select("link_no", "site", "link")
    site_index = F.array_position(
        string_array_literal(row.site for row in active_sites), F.col("site")
    )
    indexed = with_row_index(
        pending.withColumn("lane", site_index),
        "n",
        F.expr("lane = 0"),
        "site",
        "link_no",
    )

    offsets = list(accumulate((row.pending for row in active_sites), initial=0))
    offset = _lane_lookup_sql(offsets)
    quota = _lane_lookup_sql([row.quota for row in active_sites])
    preceding_counts = [
        f"least({row.pending}L, (round_no + int(lane > {n})) * {row.quota})"
        for n, row in enumerate(active_sites, 1)
    ]
    return indexed.selectExpr(
        "link_no",
        "site",
        "link",
        f"(n - {offset}) DIV {quota} AS round_no",
        f"IF(lane = 0, n, {' + '.join([*preceding_counts, f'(n - {offset}) % {quota}'])}) AS queue_pos",
    )


def deduplicate_links(links: DataFrame) -> DataFrame:
    """Return one (site, link, status) row per non-placeholder link, marked processed if any of its rows is."""
    return (
        _drop_placeholder_links(links)
        .groupBy("site", "link")
        .agg(
            F.expr(
                f"IF(any({IS_PROCESSED}), '{STATUS_PROCESSED}', '{STATUS_PENDING}') AS status"
            )
        )
    )


def count_harvested_links(harvested_links: DataFrame) -> DataFrame:
    """Return one (site, link, times_harvested) row per non-placeholder link."""
    return (
        _drop_placeholder_links(harvested_links)
        .groupBy("site", "link")
        .agg(F.count("*").alias("times_harvested"))
    )


def _drop_placeholder_links(links: DataFrame) -> DataFrame:
    return links.where(F.col("link") != NO_LINK)


def _lane_lookup_sql(values: list[int]) -> str:
    """Build SQL that looks up `values` by `lane`, the 1-based site index. Lane 0 (no quota) maps to null."""
    return f"array({', '.join(['bigint(NULL)', *map(str, values)])})[int(lane)]"
