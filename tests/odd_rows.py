"""Small input tables covering edge cases. All cards, decks, pages and malformed documents are synthetic."""

import json
from datetime import date

from tests.helpers import day

NBSP = "\xa0"
OLD_DUMP = date(2024, 1, 8)
NEW_DUMP = date(2024, 9, 8)


def make_card(card_id, name, type_line=None, cmc=None, colors=None, **fields):
    entry = {
        "dump_date": OLD_DUMP,
        "id": card_id,
        "oracle_id": f"o-{card_id}",
        "name": name,
    }
    return {
        **entry,
        "type_line": type_line,
        "cmc": cmc,
        "color_identity": colors,
        **fields,
    }


def make_deck_lines(*pairs):
    return [{"name": name, "count": count} for count, name in pairs]


def make_deck_document(main=(), side=(), **fields):
    return json.dumps(
        {
            "decklist": make_deck_lines(*main),
            "sideboard": make_deck_lines(*side),
            **fields,
        }
    )


def make_tournament_page(
    title="#3-4 Burn - Ann (+1)",
    headings=("4 SPELLS", "SIDEBOARD"),
    cards=("4 Spark", "2 Peak"),
):
    return (
        f"<div class=event_title><b>Cup &amp; Saucer</b></div><DIV CLASS='x event_title'>{title}</DIV>"
        '<a class="player_big">Ann (+1)</a><div class="meta_arch"><div class="icon"></div> Modern </div>'
        '<a href="/help/archetype">?</a><a href="archetype?a=1">Red  decks Rush decks</a>'
        + "".join(f'<div class="O14">{heading}</div>' for heading in headings)
        + "".join(f'<div class="hover_tr deck_line">{text}</div>' for text in cards)
        + '<div class="deck_line">9 views</div><!-- <div class="deck_line hover_tr">1 Ghost</div> -->'
    )


def make_builder_page(
    headings=("Spells 4", "Sideboard 2", "About"),
    cards=("4 Spark", "Print this", "2  Peak"),
):
    return (
        "<script>x = '<h1 class=\"deck-name\">Fake</h1>'</script><h1 class=deck-name>Caf&eacute; 🔥</h1>"
        '<div class="legal-formats"><div class="legal-format">Legacy</div><div class="legal-format"> </div>'
        '<div class="legal-format">Modern</div></div>'
        + "".join(f'<h2 class="section">{heading}</h2>' for heading in headings)
        + "".join(
            f'<li><a title="a > b" class="card">{text}</a></li>' for text in cards
        )
    )


CARDS = [
    make_card(
        "goblin",
        "Goblin Scout",
        "Creature — Goblin Warrior",
        1.0,
        ["R"],
        keywords=["Haste", "Haste", "haste"],
    ),
    make_card(
        "golem",
        "Tin Golem",
        "Artifact Creature - Golem",
        2.5,
        ["U", " R", "X", "U"],
        released_at="2020-01-01",
    ),
    make_card(
        "peak",
        "Peak",
        "Basic Land — Mountain",
        0.0,
        [],
        produced_mana=["R", "C"],
        frame_effects=["a", "b"],
    ),
    make_card("spark", "Spark", "Instant", None, ["G"], released_at="2019-01-01"),
    make_card(
        "spark2", f" SPARK{NBSP}", "Instant", 1.5, ["R"], released_at="2021-01-01"
    ),
    make_card("spark3", "Spark", "Instant", 1.0, ["R"], released_at="2021-01-01"),
    make_card(
        "spark4", "Spark", "Instant", 1.0, ["R"], released_at="2023-01-01", promo=True
    ),
    make_card("foreign", "Only Foreign Printing", "Sorcery", 3.5, ["B"], lang="ja"),
    make_card("faceless", "Faceless One", "Creature — Elf", 16.0, None, card_faces=[]),
    make_card("tight", "A-Tight Dash", "Creature—Elf — Druid — Extra", -1.0, ["W"]),
    make_card(
        "mac",
        "MacReady",
        f"Legendary{NBSP}Creature —\tElf Elf",
        6.5,
        ["C"],
        full_art=False,
    ),
    make_card("pet", "Lumo, the Faithful", "Creature — Cat", 3.0, ["W", "B"]),
    make_card(
        "split",
        "Dusk // Dawn",
        cmc=4.0,
        oracle_id=None,
        artist="Outer",
        keywords=["Flying"],
        card_faces=[
            {
                "oracle_id": "o-split",
                "name": "Dusk",
                "type_line": "Sorcery",
                "keywords": ["Scry"],
            },
            {"oracle_id": "", "name": "Dawn", "type_line": "Land", "artist": "Inner"},
            {"oracle_id": "o-split"},
        ],
    ),
    make_card(
        "torn",
        "Torn",
        oracle_id="",
        card_faces=[{"oracle_id": "o-1", "name": "A"}, {"oracle_id": "o-2"}],
    ),
    make_card("late", "Rejected First", oracle_id=None),
    make_card("late", "Accepted Later", "Enchantment — Aura", 0.5, dump_date=NEW_DUMP),
    make_card(
        "goblin",
        "Goblin Renamed",
        cmc=9.0,
        dump_date=NEW_DUMP,
        card_faces=[{"name": "Front"}, {"name": "Back"}],
    ),
]

DOCUMENTS = {
    "plain": make_deck_document(
        [(4, "Spark"), (20, "Peak")],
        [(1, "Tin Golem")],
        format="Modern",
        weak_archetype="Red Rush",
    ),
    "copy": make_deck_document(
        [(20, "peak"), (4, "spark ")],
        format=["Vintage", "Casual", "Modern"],
        weak_archetype=["Red", "Rush"],
    ),
    "spellings": make_deck_document(
        [
            (1, "Spark"),
            (2, f"{NBSP}Spark"),
            (0, "SPARK"),
            (1, "DuskDawn"),
            (1, "Dawn"),
            (1, "MacReady"),
        ],
        [
            (1, "Old Scout"),
            (1, "Tin/Golem"),
            (2, "Goblin Scoot"),
            (1, "only foreign printin"),
        ],
        format=["Modern", "Modern"],
        weak_archetype=[" Elves", ""],
        name='Naïve "🔥"',
    ),
    "companion": make_deck_document(
        [(4, "Spark")],
        [(1, "Lumo, the Faithful"), (1, "lumo, the faithful")],
        weak_archetype="Empty",
    ),
    "companion in main": make_deck_document(
        [(0, "Lumo, the Faithful"), (1, "Peak")], [(2, "Lumo, the Faithful")]
    ),
    "shortened": make_deck_document(
        [(1, "MacReady")], [(1, "lumo")], weak_archetype="Null lists"
    ),
    "unknown companion": make_deck_document(
        [(1, "Spark"), (1, "Peak")], [(1, "Dusk")], source="somewhere"
    ),
    "unknown cards": make_deck_document(
        [(1, "Spark"), (1, "Nope"), (1, "")], [(1, "Nope")], weak_archetype=" "
    ),
    "lands": make_deck_document(
        [(2147483647, "Peak"), (2147483647, "Peak")], format=[], weak_archetype=[]
    ),
    "excluded": make_deck_document(
        [(1, "Goblin"), (9, "Peak")], format=["Commander"], weak_archetype="red rush"
    ),
    "empty": make_deck_document([], [(1, "Spark")], format=["Commander"]),
    "bare": ' {"name": null, "notes": {"name": 5}, "decklist": null} ',
    "extra keys": '{"decklist": [{"count": 1, "foil": true, "name": "Spark"}]}',
    "failed": None,
    "json null": " null ",
    "no text": "",
    "cut off": make_deck_document([(4, "Spark")])[:-9],
    "trailing text": make_deck_document([(4, "Spark")]) + " x",
    "two documents": "{}, {}",
    "array": "[{}]",
    "text": '"null"',
    "single quotes": "{'name': 'x'}",
    "numeric name": '{"name": 5}',
    "numeric format": '{"format": ["Modern", 1]}',
    "null format": '{"format": [null]}',
    "object phrase": '{"weak_archetype": {}}',
    "board as text": '{"sideboard": ""}',
    "null line": '{"decklist": [null]}',
    "numeric card": make_deck_document([(1, 7)]),
    "quoted count": make_deck_document([("4", "Spark")]),
    "fractional count": make_deck_document([(1.5, "Spark")]),
    "huge count": make_deck_document([(2**31, "Spark")]),
}

FETCHES = [
    *(
        (fetch_id, url, day(10), text)
        for fetch_id, (url, text) in enumerate(DOCUMENTS.items(), 100)
    ),
    (100, "plain", day(10), DOCUMENTS["plain"]),
    (
        900,
        "plain",
        day(1),
        make_deck_document([(1, "Peak")], weak_archetype="Outdated"),
    ),
    (1, "failed", day(1), DOCUMENTS["plain"]),
    (2, "cut off", day(10), DOCUMENTS["plain"]),
]

DECK_PAGES = [
    ("source a", "a/plain", 200, make_tournament_page()),
    (
        "source a",
        "a/overshoot",
        200,
        make_tournament_page(
            "Burn - Bob", ("3 X", "2 Y"), ("3 Spark", "3 Peak", "1 Dusk")
        ),
    ),
    (
        "source a",
        "a/commander",
        200,
        make_tournament_page(
            "#7-Ann (+1)", ("COMMANDER", "2 LANDS"), ("1  Dusk", "2 Peak")
        ),
    ),
    ("source a", "a/no headings", 200, make_tournament_page("Ann (+1)", ())),
    ("source a", "a/no lines", 200, make_tournament_page(headings=("",), cards=())),
    (
        "source a",
        "a/no count",
        200,
        make_tournament_page(cards=("4 Spark", "Tin Golem")),
    ),
    (
        "source a",
        "a/long count",
        200,
        make_tournament_page(cards=("1234567890 Spark",)),
    ),
    ("source a", "a/null", 200, None),
    ("source a", "a/gone", 404, make_tournament_page()),
    ("source a", "a/gone later", 200, make_tournament_page()),
    ("source a", "a/gone later", None, None),
    ("source a", "a/broken later", 200, make_tournament_page()),
    ("source a", "a/broken later", 200, "<html>"),
    ("source a", "plain", 200, make_tournament_page(cards=("4 Nope",))),
    ("source b", "b/plain", 200, make_builder_page()),
    ("source b", "b/null", 200, None),
    (
        "source b",
        "b/wordy heading",
        200,
        make_builder_page(headings=("About this deck",)),
    ),
    ("source b", "b/one word", 200, make_builder_page(cards=("Tokens",))),
    ("source c", "c/plain", 200, make_builder_page()),
]

LISTING = """<table><tr><td class=S12><span><a href="e?d=1&amp;x=2&y=3">A</a></span><a>B</a><A HREF=two>C</A></td>
<td class="S120"><a href=no>D</a></td><td class='wide deck-name'><a>E</a><a href=second>F</a></td>
<td class=deck-name></td><td class=deck-name><a href='b/plain'>G</a><td class=deck-name><a href="b/new">H</a></table>"""

PAGES = [
    *(
        (n, site, "deck", url, day(n // 2), status, html)
        for n, (site, url, status, html) in enumerate(DECK_PAGES)
    ),
    (0, "source a", "deck", "a/plain", day(0), 200, make_tournament_page()),
    (50, "source a", "listing", "a/list", day(1), 200, LISTING),
    (50, "source a", "listing", "a/list", day(1), 200, LISTING),
    (51, "source b", "listing", "b/list", day(1), 200, LISTING),
    (52, "source b", "listing", "b/list", day(2), 200, LISTING),
    (53, "source b", "listing", "b/list", day(3), 503, LISTING),
    (54, "source b", "listing", "b/list", day(4), 200, None),
    (55, "source c", "listing", "c/list", day(1), 200, LISTING),
]

LINKS = [
    *((site, url, "not processed") for site, url, _, _ in DECK_PAGES),
    ("source a", "plain", "processed"),
    ("source a", "failed", None),
    ("source a", "lost", "processed"),
    ("source b", "b/plain", "processed"),
    ("source b", "No Link", "Processed"),
    ("source b", None, None),
    ("source d", None, "processed"),
]

STORED_LINES = [
    (1, "goblin", 4),
    (1, "golem", 2),
    (1, "peak", 10),
    (1, "spark", 1),
    (1, "faceless", 1),
    (2, "peak", 3),
    (3, "unknown", 4),
    (3, "torn", 1),
    (4, "golem", 1),
    (5, "goblin", 2),
    (5, "goblin", 2),
    (5, "tight", None),
    (6, "spark2", 3),
    (6, "spark3", 1),
    (7, "spark", 4),
    (8, "mac", 1),
    (8, "tight", 31),
    (8, "split", 0),
    (9, "peak", 3),
    (10, "peak", 3),
]

TABLES = {
    "card_dump": [
        {"entry_no": entry_no, **entry} for entry_no, entry in enumerate(CARDS)
    ][::-1],
    "image_files": [
        (name, 1)
        for name in (
            "goblin_0.jpg",
            "goblin_0.png",
            "split_1.png",
            "peak_0.JPG",
            "peak_0",
        )
    ],
    "term_lists": [
        ("keyword-abilities", 0, "Haste"),
        ("keyword-actions", 0, "Scry"),
        ("ability-words", 0, "Haste"),
        ("supertypes", 0, "Basic"),
        *(
            ("card-types", pos, term)
            for pos, term in enumerate(["Creature", "Land", "Basic", "Land"])
        ),
        *(
            ("creature-types", pos, term)
            for pos, term in enumerate(["Goblin", "Elf", "Golem", "Scry"])
        ),
        ("artifact-types", 0, "Golem"),
        ("other", 0, "Warrior"),
    ],
    "name_lists": [
        ("basic_lands", 0, "Peak"),
        ("companions", 0, "Lumo, the Faithful"),
        ("companions", 1, "Zed of the Dusk"),
        ("companions", 2, ""),
        ("commanders", 1, "Goblin King"),
        ("commanders", 0, "Sparky, Goblin Queen"),
        ("excluded_formats", 0, "Commander"),
        ("aliases", 0, "old scout", "Goblin Scout"),
        ("aliases", 1, "nope", "nowhere"),
        ("aliases", 2, "spark", "peak"),
    ],
    "tag_mappings": [
        ("Red Rush", ["Aggro", "Aggro", "Burn"], None),
        ("Elves", ["Control"], ["Aggro", "Midrange"]),
        ("Empty", [], None),
        ("Null lists", None, None),
        (' "padded" ', ["Control"], []),
    ],
    "archetypes": [
        ("Aggro", True, False, False),
        ("Midrange", True, None, False),
        ("Control", True, False, False),
        ("Combo", None, None, None),
    ],
    "scraped_decks": FETCHES,
    "site_pages": PAGES,
    "deck_links": [
        (-7 * n, site, link, None, None, status)
        for n, (site, link, status) in enumerate(LINKS)
    ],
    "stored_decks": [
        (1, "a", "plain", None, 3, 1),
        (2, "a", "plain", None, 0, 0),
        (3, None, None, None, 2, None),
        (4, None, None, None, 0, 5),
        (5, "b", "spellings", None, 7, 0),
        (6, "b", "shortened", None, 1, 1),
        (7, "b", "companion", None, 2, 3),
        (8, "b", "excluded", None, None, None),
        (9, "b", "failed", None, 1, 2),
    ],
    "stored_deck_cards": [
        *(
            (deck, "main", card_id, n, day(300 if deck % 3 else 274))
            for deck, card_id, n in STORED_LINES[8:]
        ),
        *((deck, "main", card_id, n, day(5)) for deck, card_id, n in STORED_LINES[:8]),
        (4, "main", "goblin", 0, day(5)),
        (1, "side", "unknown", 1, day(300)),
        (11, "side", "spark", 1, day(5)),
    ],
    "stored_deck_tags": [
        (1, "Aggro", "raw"),
        (1, "Midrange", "manual"),
        (1, "Control", "manual"),
        (1, "Aggro", "model"),
        (1, "Midrange", "model"),
        (2, "Aggro", "raw"),
        (2, "Aggro", "raw"),
        (2, "Aggro", "model"),
        (3, "Aggro", "model"),
        (4, "Combo", "manual"),
        (4, "Control", "raw"),
        (5, "aggro", "raw"),
        (5, "Aggro", "Raw"),
        (6, None, None),
        (7, "Aggro", "manual"),
        (9, "Midrange", "raw"),
        (99, "Aggro", "raw"),
        (None, "Aggro", "raw"),
    ],
}
