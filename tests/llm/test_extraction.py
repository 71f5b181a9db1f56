"""Tests for main-content extraction from HTML. All pages are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deckloom.llm import jobs
from deckloom.llm.blocks import extract_text_blocks
from deckloom.llm.extraction import FEATURES, fit_extractor
from deckloom.llm.page_examples import (
    generate_synthetic_blocks,
    generate_synthetic_pages,
)
from deckloom.operators.reuse import materialize
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower meadows had become a lake around the old mill."
SECOND_PARAGRAPH = "Nobody in the village could remember water so high, although the miller said that the beams bore older marks."
ARTICLE_HTML = f"<h1>Flood at the mill</h1><p>{FIRST_PARAGRAPH}</p><h2>Old marks</h2><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = (
    f"Flood at the mill\n\n{FIRST_PARAGRAPH}\n\nOld marks\n\n{SECOND_PARAGRAPH}"
)
MENU_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>Sport</a></ul>"
COMMENT_HTML = "<p>I have lived near that mill for thirty years and I say that this report gets nearly all of it wrong.</p>"
LAYOUTS = (
    f"<header><h1><a href=/>Daily</a></h1>{MENU_HTML}</header><main><article>{ARTICLE_HTML}<aside>{COMMENT_HTML}</aside></article>"
    f"<section id=comments><article><div class=content>{COMMENT_HTML * 5}</div></article></section></main>"
    f"<footer>{COMMENT_HTML}</footer>",
    f"<div class='cookieBanner'>{COMMENT_HTML}</div><div class='layout with-sidebar'><div class=post-body>{ARTICLE_HTML}"
    f"<div class=ad-slot>{COMMENT_HTML}</div><form>Your name <button>Send</button></form></div>"
    f"<div id=sidebar>{COMMENT_HTML}</div></div>",
    f"<form id=page><div>{MENU_HTML}</div><div role=main>{ARTICLE_HTML}<p style='display: none'>{FIRST_PARAGRAPH}</div>{COMMENT_HTML}</form>",
    f"<div class=x1>{MENU_HTML}</div><div class=x2>{ARTICLE_HTML}</div><div class=x3><div>Sam wrote</div>{COMMENT_HTML}</div>"
    "<div class=x4>© 2024 Daily</div>",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/i>Imprint</a> | <a href=/p>Privacy</a></table>",
    f"<body>{MENU_HTML}{ARTICLE_HTML}<div><a href=/n>Next story</a></div><div>© 2024 Daily</div>",
    f"{MENU_HTML}<article>{ARTICLE_HTML.replace('<p>', '<div><div><p>').replace('</p>', '</p></div></div>')}</article>",
    f"<article>{ARTICLE_HTML.replace('</h1>', '</h1><section>').replace('<h2>', '<section><h2>')}</article><nav>{MENU_HTML}</nav>",
    f"<article>{ARTICLE_HTML.replace('h2', 'h3')}<div><h3>Read on</h3>{MENU_HTML}</div></article>",
    f"<main><article>{ARTICLE_HTML}</article><section><h2>Replies</h2>{COMMENT_HTML * 2}</section></main>",
)
REPORT = "the full report of the water board on the spring floods of the last century"
CHINESE = "河水整夜上涨，到了早晨，老磨坊周围的低地已经变成了一片{}，村里没有人记得水位曾经这么高。"
# Pages with misleading class names, IDs, links or structure, mapped to the blocks expected after ARTICLE_TEXT.
MISLEADING_LAYOUTS = {
    f"{MENU_HTML}<article class='post tag-social-media'>{ARTICLE_HTML.replace('h1', 'h2')}<p>{FIRST_PARAGRAPH}</p></article>": [
        FIRST_PARAGRAPH
    ],
    f"{MENU_HTML}<article class='post has-comments'>{ARTICLE_HTML}</article>": [],
    f"<article>{ARTICLE_HTML}<section id=related-work><h2>Others</h2><p>{FIRST_PARAGRAPH}</p></section></article>": [
        "Others",
        FIRST_PARAGRAPH,
    ],
    f"<article>{ARTICLE_HTML}<section id=side-effects><h2>Harm</h2><p>{SECOND_PARAGRAPH}</p></section></article>": [
        "Harm",
        SECOND_PARAGRAPH,
    ],
    f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>": [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ],
    f"<article>{ARTICLE_HTML}<p>See <a href=/r>{REPORT}</a>.</p><p>{FIRST_PARAGRAPH}</p></article>": [
        f"See {REPORT}.",
        FIRST_PARAGRAPH,
    ],
    f"<article>{ARTICLE_HTML}<p>{CHINESE.format('<a href=/h>湖泊</a>')}</p></article>": [
        CHINESE.format("湖泊")
    ],
    f"{MENU_HTML}<main>{ARTICLE_HTML}<div id=disqus_thread>{COMMENT_HTML}</div></main>": [],
}


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(generate_synthetic_blocks(spark))


def article_text(html):
    article = re.search("<article>(.*)</article>", html or "", re.DOTALL)
    blocks = (
        re.sub("<[^>]*>", " ", block)
        for block in re.split("<p>", article[1] if article else "")
    )
    return "\n\n".join(
        filter(None, (" ".join(unescape(block).split()) for block in blocks))
    )


def test_job_extracts_exact_article_text(spark, corpus, corpus_dir):
    texts = [article_text(page["html"]) for page in corpus["pages"]]
    expected = [
        {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }
        for page, text in zip(corpus["pages"], texts)
    ]
    assert_same_rows(jobs.page_texts(spark, corpus_dir), expected)


def test_extracts_article_from_hand_written_layouts(spark, extractor):
    pages = documents(spark, LAYOUTS).withColumn("html", F.col("text"))
    assert [row.text for row in sorted(extractor.extract(pages).collect())] == [
        ARTICLE_TEXT
    ] * len(LAYOUTS)
    assert extractor.extract(pages.limit(0)).collect() == []


def test_misleading_layouts_yield_full_article_without_boilerplate(spark, extractor):
    extracted_df = extractor.extract(
        documents(spark, list(MISLEADING_LAYOUTS)).toDF("page_id", "html")
    )
    expected = [
        "\n\n".join([ARTICLE_TEXT, *extra_blocks])
        for extra_blocks in MISLEADING_LAYOUTS.values()
    ]
    assert [row.text for row in sorted(extracted_df.collect())] == expected


def test_context_features_reduce_held_out_error_rate(spark):
    train_df = materialize(generate_synthetic_blocks(spark))
    test_df = generate_synthetic_pages(spark, 300, seed=1).cache()

    def compute_error_rate(features):
        """Return the block misclassification rate. In synthetic pages, the word "story" marks main content."""
        pages = fit_extractor(train_df, features=features).extract(test_df).collect()
        errors = []
        for page in pages:
            extracted = page.text.split("\n\n")
            errors += [
                (block.text in extracted) != ("story" in block.text)
                for block in extract_text_blocks(page.html)
            ]
        return sum(errors) / len(errors)

    local_features = [
        name for name in FEATURES if not re.search("previous|next|sibling", name)
    ]
    assert 1.5 * compute_error_rate(list(FEATURES)) < min(
        compute_error_rate(local_features), 0.03
    )


def test_short_line_without_semantic_markup_is_classified_by_context(spark, extractor):
    line = "<div>Then it rained</div>"
    paragraph = f"<p>{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}</p>"
    pages = documents(
        spark,
        [
            MENU_HTML + paragraph + line + paragraph,
            paragraph + MENU_HTML + line + MENU_HTML,
        ],
    ).toDF("page_id", "html")
    assert [
        "Then it rained" in row.text
        for row in sorted(extractor.extract(pages).collect())
    ] == [True, False]


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a&amp;b &#233;&#xE9;&nbsp;\n c<br>d</p>", ["a&b éé c d"]),
        ("<p>un<b>bro</b>ken<!-- x --> &lt;p&gt;<p>next", ["unbroken <p>", "next"]),
        ("<title>t</title><script>'</p>'</script><style>p{}</style>1 < 2", ["1 < 2"]),
        ("<p>a <span hidden><span>b</span>c</span>d<svg><title/></svg> e", ["a d e"]),
        ("<noscript><p>a</p></noscript><ul><li hidden>b<li>c</ul>", ["c"]),
        ("<p>a<p hidden>b<p>c<p>cut off <a href='x", ["a", "c", "cut off"]),
        ("<div>" * 5000 + "&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(7),
)
def test_extracts_visible_text_blocks(html, texts):
    assert [block.text for block in extract_text_blocks(html)] == texts


def test_link_density_counts_characters():
    assert extract_text_blocks("<p>one <a href=x>two three</a> <a name=y>four</a></p>")[
        0
    ][1:3] == (4, 8 / 15)


@given(
    st.lists(
        st.sampled_from(
            [
                "<p>",
                "</p>",
                "<div hidden>",
                "</div>",
                "<a href>",
                "<svg>",
                "</html>",
                "<",
                "x ",
            ]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_blocks(parts):
    assert all(
        block.text == block.text.strip() != ""
        for block in extract_text_blocks("".join(parts))
    )
