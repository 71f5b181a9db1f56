"""Slow, pure-Python reference implementations of jobs SQL cannot express: page parsing, name resolution, deck loading."""

import hashlib
import re
from collections import Counter, defaultdict
from difflib import SequenceMatcher
from functools import cache
from html.parser import HTMLParser

import pyarrow as pa

from tests.helpers import day, input_rows, run_statement


class Page(HTMLParser):
    """Collect every element of a page, with its text and nested anchors, using the standard library's parser."""

    def __init__(self, html):
        super().__init__()
        self.elements, self.open = [], []
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attributes):
        enclosing_tags = [
            element["tag"] for element in self.open if element["tag"] in (tag, "table")
        ]
        if tag in ("td", "a") and enclosing_tags[-1:] == [tag]:
            self.handle_endtag(tag)
        element = {**dict(reversed(attributes)), "tag": tag, "text": "", "anchors": []}
        for ancestor in self.open if tag == "a" else ():
            ancestor["anchors"].append(element)
        self.elements.append(element)
        self.open.append(element)

    def handle_endtag(self, tag):
        if any(element["tag"] == tag for element in self.open):
            while self.open.pop()["tag"] != tag:
                pass

    def handle_data(self, data):
        if not self.cdata_elem:
            for element in self.open:
                element["text"] += data

    def select(self, tag, *classes):
        return [
            e
            for e in self.elements
            if e["tag"] == tag and set(classes) <= set((e.get("class") or "").split())
        ]

    def texts(self, tag, *classes):
        return [element["text"].strip() for element in self.select(tag, *classes)]


def distinct_pages(input_dir, kind):
    return {
        page["page_id"]: page
        for page in input_rows(input_dir, "site_pages")
        if page["kind"] == kind
    }.values()


def harvested_links(input_dir):
    rows = []
    for page in distinct_pages(input_dir, "listing"):
        html, links = Page(page["html"] if page["http_status"] == 200 else None), []
        if page["site"] == "source a":
            anchors = [
                anchor
                for cell in html.select("td", "S12")
                for anchor in cell["anchors"]
            ]
            links = [
                "https://a.example/" + anchor["href"]
                for anchor in anchors
                if "href" in anchor
            ]
        elif page["site"] == "source b":
            links = [
                (cell["anchors"] or [{}])[0].get("href", "No Link")
                for cell in html.select("td", "deck-name")
            ]
        for pos, link in enumerate(links):
            rows.append(
                {
                    "page_id": page["page_id"],
                    "pos": pos,
                    "site": page["site"],
                    "link": link,
                }
            )
    return rows


def parse_integer(text):
    if not re.fullmatch("[0-9]{1,9}", text):
        raise ValueError(text)
    return int(text)


def split_boards(lines, main_size):
    main = []
    while len(main) < len(lines) and copies(main) < main_size:
        main.append(lines[len(main)])
    return main, lines[len(main) :]


def copies(lines):
    return None if lines is None else sum(line["count"] for line in lines)


def tournament_deck(html):
    event, title, *_ = html.texts("div", "event_title")
    line_parts = (
        text.split(" ", 1) for text in html.texts("div", "deck_line", "hover_tr")
    )
    lines = [
        {"name": name, "count": parse_integer(count)} for count, name in line_parts
    ]
    heading_tokens = [
        (text.split() or [""])[0] for text in html.texts("div", "O14")
    ] + ["SIDEBOARD"]
    heading_tokens = heading_tokens[
        : ["SIDEBOARD" in token for token in heading_tokens].index(True)
    ]
    section_sizes = [
        int(token) for token in heading_tokens if re.fullmatch("[0-9]{1,9}", token)
    ]
    commander = [lines.pop(0)] if len(section_sizes) < len(heading_tokens) else []
    main, side = split_boards(lines, sum(section_sizes))
    player = (html.texts("a", "player_big") + ["Unknown Player"])[0]
    placement, name = re.fullmatch(
        rf"(?s)(?:#(\d+(?:-\d+)?)\s*)?(.*?)(?:\s*-\s*{re.escape(player)})?", title
    ).groups()
    phrases = [
        anchor["text"].strip()
        for anchor in html.select("a")
        if anchor.get("href", "").startswith("archetype")
    ]
    return {
        "event": event,
        "name": name,
        "placement": placement or "Unknown Placement",
        "formats": (html.texts("div", "meta_arch") + ["Unknown Format"])[:1],
        "weak_archetype": (phrases + ["Unknown Archetype"])[0]
        .replace(" decks", "")
        .split(" "),
        "decklist": main,
        "sideboard": commander + side,
    }


def builder_deck(html):
    headings = [
        text.split(" ", 1) for text in html.texts("h2", "section") + ["Sideboard"]
    ]
    headings = headings[
        : ["Sideboard" in heading[0] for heading in headings].index(True)
    ]
    line_parts = (text.split(" ", 1) for text in html.texts("a", "card"))
    lines = [
        {"name": name.strip(), "count": int(n)}
        for n, name in line_parts
        if re.fullmatch("[0-9]{1,9}", n)
    ]
    main, side = split_boards(
        lines, sum(parse_integer(size.strip()) for _, size in headings)
    )
    name = (html.texts("h1", "deck-name") + ["Unknown Deck"])[0]
    formats = [text for text in html.texts("div", "legal-format") if text]
    return {"name": name, "formats": formats, "decklist": main, "sideboard": side}


def page_records(input_dir):
    """Return one record per deck page from the two supported sites. Missing fields default to None."""
    parsers = {"source a": tournament_deck, "source b": builder_deck}
    records = []
    for page in distinct_pages(input_dir, "deck"):
        if page["site"] not in parsers:
            continue
        record = defaultdict(type(None), page, state="failed")
        if page["http_status"] == 200:
            try:
                record.update(parsers[page["site"]](Page(page["html"])), state="ok")
            except (ValueError, IndexError):
                record["state"] = "error"
        records.append(record)
    return records


def get_latest_pages(records):
    return {
        record["url"]: record
        for record in sorted(records, key=lambda r: (r["fetched_at"], r["page_id"]))
    }


@cache
def name_index(input_dir):
    return {
        (row["kind"], row["name_key"]): row["card_id"]
        for row in run_statement(input_dir, "card_name_index")
    }


@cache
def similar_entries(input_dir, typed):
    """Scan the full name index and return (kind, name_key, card_id, similarity) for each fuzzy match of `typed`."""
    matcher = SequenceMatcher(None, "", typed, autojunk=False)
    chars = set(typed)
    matches = []
    for (kind, key), card_id in name_index(input_dir).items():
        matcher.set_seq1(key)
        is_candidate = matcher.real_quick_ratio() >= 0.9 and 10 * len(
            chars ^ set(key)
        ) <= len(key) + len(typed)
        if typed and is_candidate and matcher.ratio() >= 0.9:
            matches.append((kind, key, card_id, matcher.ratio()))
    return matches


def closest_entry(input_dir, typed):
    return max(
        similar_entries(input_dir, typed),
        key=lambda hit: (hit[0] == "card", hit[3], hit[1]),
        default=None,
    )


@cache
def listed(input_dir, list_name):
    rows = input_rows(input_dir, "name_lists")
    return {
        row["name"]: row["replacement"] for row in rows if row["list_name"] == list_name
    }


@cache
def resolve(input_dir, name):
    """Resolve a trimmed card name to (method, kind, name_key, card_id)."""
    variants = {
        "split": re.sub("([a-z])(?=[A-Z])", r"\1 // ", name),
        "alias": listed(input_dir, "aliases").get(name.lower()) or "",
        "slash": " ".join(name.replace("/", " ").split()),
    }
    candidates = (
        (method, kind, text.strip().lower())
        for method, text in variants.items()
        for kind in ("card", "face")
    )
    for method, kind, key in candidates:
        if key and (kind, key) in name_index(input_dir):
            return method, kind, key, name_index(input_dir)[kind, key]
    best_match = closest_entry(input_dir, name.lower())
    return ("fuzzy", *best_match[:3]) if best_match else ("none", None, None, None)


def parsed_decks(input_dir):
    return [
        deck
        for deck in run_statement(input_dir, "current_documents")
        if deck["state"] == "ok"
    ]


def filter_excluded_formats(input_dir, decks):
    return [
        deck
        for deck in decks
        if listed(input_dir, "excluded_formats").keys().isdisjoint(deck["formats"])
    ]


def load(input_dir, decks):
    """Return the loaded decks with their `cards`, and the decks skipped because of unresolved names."""
    loaded, skipped = [], []
    for deck in decks:
        if not deck["decklist"]:
            continue
        first_cards = [
            board[0]["name"].lower()
            for board in (deck["decklist"], deck["sideboard"])
            if board
        ]
        matches = [
            name
            for name in listed(input_dir, "companions")
            if any(c and c in name.lower() for c in first_cards)
        ]
        companion, copies_by_name = min(matches, default=None), Counter()
        for line in deck["decklist"]:
            copies_by_name["main", line["name"].strip()] += line["count"]
        if companion:
            copies_by_name.setdefault(("main", companion), 1)
        for line in deck["sideboard"]:
            if line["name"].strip() != companion:
                copies_by_name["side", line["name"].strip()] += line["count"]

        unresolved = [
            (board, name)
            for board, name in copies_by_name
            if resolve(input_dir, name)[3] is None
        ]
        if unresolved:
            board, name = unresolved[0]
            skipped.append(
                {
                    "url": deck["url"],
                    "board": board,
                    "name": name,
                    "unresolved_names": len(unresolved),
                }
            )
            continue
        cards = Counter()
        for (board, name), count in copies_by_name.items():
            cards[board, resolve(input_dir, name)[3]] += count
        hash_parts = sorted(
            f"{name.lower()}:{count}"
            for (board, name), count in copies_by_name.items()
            if board == "main"
        )
        summary = {
            "deck_hash": hashlib.sha256(",".join(hash_parts).encode()).hexdigest(),
            "source": "unknown" if deck["source"] is None else deck["source"],
            "companion": companion,
            "companion_id": companion and resolve(input_dir, companion)[3],
            "main_cards": sum(board == "main" for board, _ in cards),
            "main_copies": sum(
                count for (board, _), count in cards.items() if board == "main"
            ),
            "side_copies": sum(
                count for (board, _), count in cards.items() if board == "side"
            ),
        }
        loaded.append({**deck, **summary, "cards": cards})
    return loaded, skipped


def card_rows(loaded_decks):
    return [
        {"url": deck["url"], "board": board, "card_id": card_id, "copies": count}
        for deck in loaded_decks
        for (board, card_id), count in deck["cards"].items()
    ]


def load_decks_with_stats(input_dir, decks):
    """Filter out excluded formats and return the successfully loaded decks with their statistics."""
    loaded, _ = load(input_dir, filter_excluded_formats(input_dir, decks))
    deck_cards = pa.Table.from_pylist(
        [
            {**row, "deck_id": row["url"], "loaded_at": day(0)}
            for row in card_rows(loaded)
        ]
    )
    stats = {
        row.pop("deck_id"): row
        for row in run_statement(input_dir, "deck_stats", stored_deck_cards=deck_cards)
    }
    return [{**deck, **stats[deck["url"]]} for deck in loaded]


def mapped_tags(input_dir, decks):
    mappings = {row["phrase"]: row for row in input_rows(input_dir, "tag_mappings")}
    return [
        {"deck_id": deck["url"], "archetype_name": tag, "source": source}
        for deck in decks
        for source, column in (("raw", "mapping_tag"), ("manual", "manual_tag"))
        for tag in mappings.get(deck["phrase"], {}).get(column) or []
    ]
