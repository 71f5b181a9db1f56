"""Parse deck links and deck records from the stored pages of the two deck sites.

Pages are parsed first and the results deduplicated afterwards, so deduplication never shuffles raw HTML.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckloom.functions.decks import copies, count_main_deck_lines, total
from deckloom.functions.html import Selector, anchors_by_element, element_texts
from deckloom.functions.text import head, integer, after_first_space, trim, words
from deckloom.operators.frontier import NO_LINK, STATUS_PENDING
from deckloom.operators.partitions import repartition_if_small
from deckloom.operators.reuse import evaluate_once

TOURNAMENT_SITE = "source a"
BUILDER_SITE = "source b"
TOURNAMENT_BASE_URL = "https://a.example/"
# Sort columns that determine the latest fetch of a page.
PAGE_ORDER = ("fetched_at", "page_id")

_PAGE_COLUMNS = ("page_id", "site", "url", "fetched_at")


def extract_links(
    site_pages: DataFrame, tournament_base_url: str = TOURNAMENT_BASE_URL
) -> DataFrame:
    """Return one row per deck link on a listing page, numbered in document order, with defaults for a new entry."""
    listings_df = site_pages.where(
        "kind = 'listing' AND http_status = 200 AND html IS NOT NULL"
    )

    def extract_site_links(
        site: str, cell_selector: Selector, links: Column
    ) -> DataFrame:
        pages = repartition_if_small(listings_df.where(F.col("site") == site))
        cells_df = pages.select(
            "page_id", "site", anchors_by_element("html", cell_selector).alias("cells")
        )
        return cells_df.select(
            "page_id", "site", F.posexplode(links).alias("pos", "link")
        )

    all_hrefs = F.expr("array_compact(array_distinct(flatten(cells)).href)")
    absolute_urls = F.transform(
        all_hrefs, lambda href: F.concat(F.lit(tournament_base_url), href)
    )
    first_hrefs = F.expr(
        f"transform(cells, anchors -> coalesce(get(anchors, 0).href, '{NO_LINK}'))"
    )
    tournament_links_df = extract_site_links(
        TOURNAMENT_SITE, Selector("td", ("S12",)), absolute_urls
    )
    builder_links_df = extract_site_links(
        BUILDER_SITE, Selector("td", ("deck-name",)), first_hrefs
    )
    return (
        tournament_links_df.union(builder_links_df)
        .distinct()
        .selectExpr(
            "page_id",
            "pos",
            "site",
            "link",
            "'Unknown Archetype' AS archetype",
            "'Unknown Format' AS format_name",
            f"'{STATUS_PENDING}' AS status",
        )
    )


def filter_deck_pages(site_pages: DataFrame, *sites: str) -> DataFrame:
    """Return the deck pages of the given sites, defaulting to all supported sites."""
    return site_pages.where(
        (F.col("kind") == "deck") & F.col("site").isin(*(sites or READERS))
    )


def read_decks(site_pages: DataFrame) -> DataFrame:
    """Parse each deck page from both sites into a deck record."""
    return read_tournament_decks(site_pages).unionByName(read_builder_decks(site_pages))


def read_tournament_decks(site_pages: DataFrame) -> DataFrame:
    """Parse each deck page from the tournament site into a deck record.

    Section headings such as '24 LANDS' give the main deck size. A heading without a number marks a
    commander deck, whose first line is the commander and goes to the sideboard.
    """
    texts_df = _extract_texts(
        filter_deck_pages(site_pages, TOURNAMENT_SITE),
        titles=Selector("div", ("event_title",)),
        players=Selector("a", ("player_big",)),
        formats=Selector("div", ("meta_arch",)),
        archetypes=Selector("a", href_prefix="archetype"),
        headings=Selector("div", ("O14",)),
        lines=Selector("div", ("deck_line", "hover_tr")),
    )
    first_words = F.transform(
        "headings", lambda text: F.coalesce(F.get(words(text), 0), F.lit(""))
    )
    section_sizes = F.transform(
        _take_until(first_words, lambda word: word.contains("SIDEBOARD")), integer
    )
    parsed_df = texts_df.withColumn("sizes", section_sizes).withColumns(
        {
            "lines": F.transform(
                "lines", lambda text: _build_line(after_first_space(text), head(text))
            ),
            "budget": total(F.array_compact("sizes")),
            "commanders": F.expr("int(exists(sizes, size -> size IS NULL))"),
        }
    )
    title = F.expr("get(titles, 1)")
    placement_re = r"\A#([0-9]+(?:-[0-9]+)?)(?U)\s*"
    return _build_deck_records(
        parsed_df,
        is_error=F.expr("""size(titles) < 2 OR size(lines) < commanders
               OR exists(lines, line -> line.name IS NULL OR line.count IS NULL)"""),
        name=_strip_player_suffix(
            F.regexp_replace(title, placement_re, ""),
            _first_or_default("players", "Unknown Player"),
        ),
        formats=F.array(_first_or_default("formats", "Unknown Format")),
        weak_archetype=F.split(
            F.replace(
                _first_or_default("archetypes", "Unknown Archetype"), F.lit(" decks")
            ),
            " ",
        ),
        source=F.lit("Source A"),
        event=F.expr("get(titles, 0)"),
        placement=F.when(
            title.rlike(placement_re), F.regexp_extract(title, placement_re, 1)
        ).otherwise("Unknown Placement"),
    )


def read_builder_decks(site_pages: DataFrame) -> DataFrame:
    """Parse each deck page from the deck-building site into a deck record.

    Section headings such as 'Lands 24' give the main deck size. The site styles some plain links
    like cards; those have no leading count and are skipped.
    """
    texts_df = _extract_texts(
        filter_deck_pages(site_pages, BUILDER_SITE),
        titles=Selector("h1", ("deck-name",)),
        formats=Selector("div", ("legal-format",)),
        headings=Selector("h2", ("section",)),
        cards=Selector("a", ("card",)),
    )
    main_headings = _take_until(
        F.col("headings"), lambda text: head(text).contains("Sideboard")
    )
    lines = F.transform(
        "cards", lambda text: _build_line(trim(after_first_space(text)), head(text))
    )
    parsed_df = texts_df.withColumns(
        {
            "lines": F.filter(lines, lambda line: line["count"].isNotNull()),
            "budget": total(
                F.transform(
                    main_headings, lambda text: integer(trim(after_first_space(text)))
                )
            ),
            "commanders": F.lit(0),
        }
    )
    return _build_deck_records(
        parsed_df,
        is_error=F.expr(
            "budget IS NULL OR exists(cards, text -> NOT contains(text, ' '))"
        ),
        name=_first_or_default("titles", "Unknown Deck"),
        formats=F.array_remove("formats", ""),
        weak_archetype=F.lit(["Unknown Archetype"]),
        source=F.lit("source b"),
        event=F.lit("Unknown Event"),
        placement=F.lit("Unknown Placement"),
    )


READERS = {TOURNAMENT_SITE: read_tournament_decks, BUILDER_SITE: read_builder_decks}


def to_document_json() -> Column:
    """Serialize a deck record as a JSON deck document; null unless its state is 'ok'.

    `weak_archetype` is an array of words for the tournament site and a single string for the deck-building site.
    """

    def build_json_sql(archetype_sql: str) -> str:
        return f"""to_json(struct(name, formats AS format, {archetype_sql} AS weak_archetype, decklist, sideboard,
                                  source, url, event, placement))"""

    return F.expr(f"""CASE WHEN state != 'ok' THEN NULL
                 WHEN site = '{BUILDER_SITE}' THEN {build_json_sql("weak_archetype[0]")}
                 ELSE {build_json_sql("weak_archetype")} END""")


def to_crawl_results(records_df: DataFrame) -> DataFrame:
    """Convert deck records to crawl results: page metadata, state, deck summary and JSON document."""
    return records_df.select(
        *_PAGE_COLUMNS,
        "state",
        "name",
        copies("decklist").alias("main_copies"),
        copies("sideboard").alias("side_copies"),
        to_document_json().alias("doc"),
    )


def error_pages(records_df: DataFrame) -> DataFrame:
    return (
        records_df.where("state = 'error'").select("page_id", "site", "url").distinct()
    )


def _extract_texts(pages: DataFrame, **selectors: Selector) -> DataFrame:
    """Return the page columns, `is_fetched`, and one array of trimmed element texts per selector."""
    texts = evaluate_once(
        element_texts(F.expr("IF(http_status = 200, html, NULL)"), **selectors)
    )
    df = repartition_if_small(pages).select(
        *_PAGE_COLUMNS,
        F.expr("http_status <=> 200 AS is_fetched"),
        texts.alias("texts"),
    )
    return df.withColumns(
        {name: F.transform(f"texts.{name}", trim) for name in selectors}
    ).drop("texts")


def _build_deck_records(
    pages: DataFrame, is_error: Column, **fields: Column
) -> DataFrame:
    """Derive each page's state and split the lines of valid pages into main deck and sideboard.

    `pages` must have the columns `lines`, `budget` and `commanders`.
    """
    state = (
        F.when(F.expr("NOT is_fetched"), "failed")
        .when(is_error, "error")
        .otherwise("ok")
    )
    df = pages.select(
        "*",
        F.expr("slice(lines, commanders + 1, size(lines)) AS body"),
        evaluate_once(state).alias("state"),
    )
    fields["decklist"] = F.expr("slice(body, 1, main_lines)")
    fields["sideboard"] = F.expr(
        "concat(slice(lines, 1, commanders), slice(body, main_lines + 1, size(body)))"
    )
    is_ok = F.expr("state = 'ok'")
    return df.withColumn("main_lines", count_main_deck_lines("body", "budget")).select(
        *_PAGE_COLUMNS,
        "state",
        *(F.when(is_ok, value).alias(name) for name, value in fields.items()),
    )


def _build_line(name: Column, count: Column) -> Column:
    return F.struct(name.alias("name"), integer(count).alias("count"))


def _first_or_default(array_col: str, default: str) -> Column:
    return F.expr(f"coalesce(get({array_col}, 0), '{default}')")


def _take_until(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the items before the first one that satisfies `predicate`, or all items if none does."""
    end = F.array_position(F.array_append(F.transform(items, predicate), True), True)
    return F.slice(items, 1, (end - 1).cast("int"))


def _strip_player_suffix(title: Column, player: Column) -> Column:
    """Remove a trailing ' - <player>' from a title. The player name is matched literally, not as a regex."""
    separator_re = r"(?U)\s*-\s*\z"
    prefix = F.left(title, F.length(title) - F.length(player))
    return F.when(
        title.endswith(player) & prefix.rlike(separator_re),
        F.regexp_replace(prefix, separator_re, ""),
    ).otherwise(title)
