"""Synthetic labelled text blocks for training the content extractor when no labelled pages are available.

A seeded generator builds pages from common layouts: semantic tags, descriptive class names, anonymous containers, or
no containers. Main content and boilerplate each repeat a different placeholder word, which determines the label.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckloom.llm.extraction import extract_page_blocks

# Models trained with different seeds disagree on rare layouts. This seed was selected using hand-written pages.
_SEED = 3
_MAIN, _OTHER = "story", "chrome"
_SEMANTIC_TAGS = {
    "menu": "nav",
    "sidebar": "aside",
    "header": "header",
    "footer": "footer",
    "article": "article",
}


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int, seed: int = _SEED
) -> DataFrame:
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.table({"html": [_PageGenerator(rng).page() for _ in range(num_pages)]})
    ).coalesce(1)


def generate_synthetic_blocks(
    spark: SparkSession, num_pages: int = 1200, seed: int = _SEED
) -> DataFrame:
    """Return synthetic page blocks labelled with `is_main`, in the schema that `fit_extractor` expects."""
    return extract_page_blocks(
        generate_synthetic_pages(spark, num_pages, seed)
    ).withColumn("is_main", F.col("text").contains(_MAIN))


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self.draw = rng
        self.style = rng.choice(("semantic", "semantic", "named", "anonymous", "flat"))
        self.longest = rng.choice((28, 60, 150))

    def page(self) -> str:
        linked_name = f"<h1>{self.link(_OTHER, 1, 3)}</h1>{self.maybe(self.line(2, 8))}"
        plain_name = f"<h1>{self.words(_OTHER, 1, 3, 0)}</h1>{self.links(1, 2)}"
        header = self.part("header", self.draw.choice((linked_name, plain_name)))
        consent = f"<div>{self.words(_OTHER, 8, 24)} {self.link(_OTHER, 2, 4)}</div>"
        notice = self.part("notice", self.draw.choice((consent, self.chatter())))
        teasers = self.heading(_OTHER) + self.links(2, 9)
        sidebars = (
            self.part("sidebar", teasers + self.chatter(3)),
            self.form() + self.aside("sidebar"),
        )
        footer_content = self.maybe(self.links(1, 2)) + self.line(3, 14)
        footer_content += self.draw.choice(("", self.chatter(), self.links(1, 2)))
        footer = self.part(
            "footer", self.draw.choice((footer_content, self.words(_OTHER, 2, 20)))
        )
        top = (
            self.maybe(notice)
            + self.maybe(header)
            + self.maybe(self.part("menu", self.links(1, 2)), 0.85)
        )
        bottom = (
            self.maybe(self.comments())
            + self.maybe(self.draw.choice(sidebars))
            + self.maybe(footer, 0.85)
        )
        bottom = self.maybe(self.part("menu", self.links(1, 3)), 0.25) + bottom
        middle = self.article()
        if self.style == "semantic" and middle.startswith(("<article>", "<main>")):
            trailing_section = f"<section>{self.heading(_OTHER)}{self.chatter(3)}{self.chatter()}</section>"
            related_post = f"<section><article>{_wrap_in_divs(self.chatter(6), self.draw.randint(0, 1))}</article></section>"
            middle += self.maybe(
                self.draw.choice((self.chatter(), trailing_section, related_post)), 0.8
            )
            middle = self.draw.choice((middle, f"<main>{middle}</main>"))
        return f"<html><body>{top}{self.maybe(self.advert())}{middle}{self.maybe(bottom, 0.85)}</body></html>"

    def article(self) -> str:
        level = self.draw.choice((1, 1, 1, 2))
        title = f"<h{level}>{self.words(_MAIN, 1, self.draw.choice((6, 16)), 0.3)}</h{level}>"
        body = self.paragraph(12) + "".join(
            self.passage() for _ in range(self.draw.randint(1, 6))
        )
        if self.style == "flat":
            short_article = self.maybe(title) + self.draw.choice(
                (self.interlude(), self.paragraph(25))
            )
            return self.draw.choice((title + body, short_article))
        extra_body = "".join(self.paragraph(12) for _ in range(self.draw.randint(1, 3)))
        max_words, num_paragraphs = self.draw.choice(
            ((3, 1), (3, 20), (11, 2), (11, 8), (None, 1), (None, 2))
        )
        short_body = "".join(
            self.paragraph(1, max_words) for _ in range(num_paragraphs)
        )
        optional_title = "" if self.style == "semantic" else title
        subsection = f"<section>{self.heading(_MAIN)}{self.paragraph(12)}</section>"
        section = f"<section>{self.heading(_MAIN)}{extra_body}{self.maybe(subsection)}</section>"
        depth = self.draw.randint(1, 3)
        container_tag = "main" if self.style == "semantic" else "div"
        wrapped_body = "".join(
            _wrap_in_divs(self.paragraph(12), depth)
            for _ in range(self.draw.randint(2, 8))
        )
        wrapped_title = _wrap_in_divs(title, self.draw.randint(0, 3))
        layout_weights = {
            self.part("article", title + self.maybe(short_body) + body): 5,
            self.part(
                "article", self.draw.choice((title, optional_title)) + short_body
            ): 3,
            self.part(
                "article",
                f"<header>{title}{self.maybe(self.line(2, 6))}</header>{body}",
            ): 1,
            self.part(
                "article",
                wrapped_title
                + _wrap_in_divs(self.draw.choice((body, extra_body)), depth),
            ): 5,
            f"<article>{wrapped_title}{wrapped_body}</article>": 3,
            self.part("article", wrapped_title + section + self.maybe(section)): 2,
            self.part(
                "article",
                title
                + self.draw.choice((body, extra_body))
                + section
                + self.maybe(section),
            ): 4,
            f"<{container_tag}>{title}{body}{self.draw.choice((self.aside('comments'), self.comments()))}</{container_tag}>": 4,
            f"<article>{title}{body}<div id=comments>{self.comments()}</div></article>": 1,
            f"<article>{title}{self.paragraph(12)}{_wrap_in_divs(self.draw.choice((body, extra_body)), depth)}</article>": 2,
            self.part("article", optional_title + body): 1,
            f"<div>{title}{self.part('article', body)}</div>": 1,
            f"<div>{title}{body}</div><div>{self.paragraph(12)}{extra_body}</div>": 3,
        }
        return self.draw.choices(list(layout_weights), list(layout_weights.values()))[0]

    def passage(self) -> str:
        mostly_linked = f"{self.words(_MAIN, 0, 5, 0)} {self.link(_MAIN, 5, 25)}{self.words(_MAIN, 0, 2)}"
        passage_weights = {
            self.paragraph(12): 8,
            self.paragraph(1, 11) + self.paragraph(12) * (self.style == "flat"): 5,
            self.heading(_MAIN) + self.paragraph(self.draw.choice((1, 12))): 3,
            f"<p>{self.words(_MAIN, 5, 30, 0)} {self.link(_MAIN, 1, 6)} {self.words(_MAIN, 1, 20)}</p>": 2,
            f"<p>{mostly_linked}</p>": 3,
            f"<ul>{''.join(f'<li>{self.words(_MAIN, 1, 14, 0.3)}' for _ in range(3))}</ul>{self.paragraph(12)}": 1,
            f"<div>{self.words(_MAIN, 25 if self.style == 'flat' else 1, 60)}</div>": 2,
            self.interlude(): 3,
            self.advert() + self.maybe(self.paragraph(12)): 1,
            self.form(): 1,
            self.inset() + self.maybe(self.paragraph(12)): 2,
        }
        return self.draw.choices(list(passage_weights), list(passage_weights.values()))[
            0
        ]

    def comments(self) -> str:
        comment_blocks = [
            self.part("comment", self.line(2, 6) + self.chatter(3))
            for _ in range(self.draw.randint(1, 3))
        ]
        thread = self.maybe(
            self.heading(_OTHER), 0.5 * (self.style != "flat")
        ) + "".join(comment_blocks)
        return self.draw.choice(
            (self.part("comments", thread), comment_blocks[0], self.aside("comments"))
        )

    def interlude(self) -> str:
        return f"{self.paragraph(25)}<div>{self.words(_MAIN, 1, 14, 0.4)}</div>{self.paragraph(25)}"

    def inset(self) -> str:
        """Generate boilerplate to embed within an article."""
        links = f"<div>{self.maybe(self.heading(_OTHER))}{self.links(1, 6)}</div>"
        return self.draw.choice((links, links, f"<aside>{self.chatter(3)}</aside>"))

    def form(self) -> str:
        return f"<form>{self.words(_OTHER, 1, 6, 0)}</form>"

    def aside(self, name: str) -> str:
        """Generate text-only boilerplate. Longer blocks get a tag or id that distinguishes them from the article."""
        if self.style in ("anonymous", "flat") or self.draw.random() < 0.5:
            return self.part(name, self.chatter())
        wrappers = (
            f"<div id={name}>{{}}</div>",
            f"<div id={name}><article>{{}}</article></div>",
            "<aside>{}</aside>",
        )
        return self.draw.choice(wrappers).format(self.chatter(6))

    def part(self, name: str, content: str) -> str:
        if self.style == "semantic" and name in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[name]}>{content}</{_SEMANTIC_TAGS[name]}>"
        omit_class_name = self.style == "anonymous" or self.draw.random() < 0.4
        return (
            content
            if self.style == "flat"
            else f"<div class='{'' if omit_class_name else name}'>{content}</div>"
        )

    def advert(self) -> str:
        if self.style in ("anonymous", "flat"):
            return self.part("advert", f"<div>{self.link(_OTHER, 3, 12)}</div>")
        return f"<div class=advert>{self.draw.choice((self.words(_OTHER, 1, 40), self.chatter()))}</div>"

    def chatter(self, max_paragraphs: int = 1) -> str:
        """Generate boilerplate paragraphs, or a short line on flat pages, where they would look like main content."""
        paragraphs = (
            f"<p>{self.words(_OTHER, 3, 45)}</p>"
            for _ in range(self.draw.choice((1, 1, 1, max_paragraphs)))
        )
        return self.line(2, 9) if self.style == "flat" else "".join(paragraphs)

    def paragraph(self, min_words: int, max_words: int | None = None) -> str:
        return f"<p>{self.words(_MAIN, min_words, max_words or self.longest)}</p>"

    def heading(self, word: str) -> str:
        level = self.draw.randint(2, 4)
        return f"<h{level}>{self.words(word, 1, 6, 0)}</h{level}>"

    def line(self, min_words: int, max_words: int) -> str:
        return f"<div>{self.words(_OTHER, min_words, max_words, 0.4)}</div>"

    def links(self, min_words: int, max_words: int) -> str:
        return f"<ul>{''.join(f'<li>{self.link(_OTHER, min_words, max_words)}' for _ in range(self.draw.randint(2, 4)))}</ul>"

    def link(self, word: str, min_words: int, max_words: int) -> str:
        return f"<a href=/>{self.words(word, min_words, max_words, 0)}</a>"

    def words(
        self,
        word: str,
        min_words: int,
        max_words: int,
        full_stop_probability: float = 0.8,
    ) -> str:
        return " ".join([word] * self.draw.randint(min_words, max_words)) + self.maybe(
            ".", full_stop_probability
        )

    def maybe(self, content: str, probability: float = 0.5) -> str:
        return content if self.draw.random() < probability else ""


def _wrap_in_divs(content: str, depth: int) -> str:
    return "<div>" * depth + content + "</div>" * depth
