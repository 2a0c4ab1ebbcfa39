"""Synthetic labelled pages for bootstrapping an extractor before any real pages have been labelled.

Each page embeds a generated article in a randomly chosen common web layout. A layout marks its zones with semantic
tags, with descriptive class names, or not at all. The words are random, so a model learns from markup and text
structure, which generalize across languages. Some article elements get class names or ids that resemble boilerplate,
so the model also learns when those names are misleading.
"""

from html import escape
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.llm.batches import map_texts
from linkloom.llm.zones import ZONE_WORDS

N_STARTER_PAGES = 2000

SECTIONING_TAGS = {
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "content": "article",
}

# Common boilerplate phrases by zone. They occasionally appear in article text too.
STOCK_PHRASES = {
    "advert": ["Advertisement", "Sponsored"],
    "comments": ["says:", "wrote:", "Reply"],
    "footer": ["©", "Copyright", "All rights reserved.", "Privacy"],
    "form": ["Subscribe to our newsletter", "Sign up", "Leave a reply"],
    "notice": ["We use cookies.", "Read our privacy policy.", "Subscribe"],
    "sidebar": ["Related", "Read more"],
}

_GENERIC_WORDS = [
    word for _, generic_words in ZONE_WORDS.values() for word in generic_words.split()
]
_PAGE_TYPE = pa.struct({"html": pa.string(), "main_text": pa.string()})


def generate_starter_pages(
    spark: SparkSession, n_pages: int = N_STARTER_PAGES, first_seed: int = 0
) -> DataFrame:
    """Generate ``(html, main_text)`` rows deterministically from consecutive seeds."""

    def build_pages(seeds: pa.Array) -> pa.Array:
        return pa.array(
            [_PageBuilder(seed).page() for seed in seeds.to_pylist()], _PAGE_TYPE
        )

    seeds = spark.range(
        first_seed, first_seed + n_pages, numPartitions=n_pages // 200 + 1
    )
    return seeds.select(
        map_texts(col("id").cast("string"), build_pages, _PAGE_TYPE).alias("page")
    ).select("page.*")


class _PageBuilder:
    """Builds one synthetic page and records its article lines as the ground truth."""

    def __init__(self, seed: str):
        self._random = Random(seed)
        self._style = self._random.choice(
            ["tags", "tags", "names", "names", "bare", "bare"]
        )
        self._lines: list[str] = []

    def page(self) -> tuple[str, str]:
        if self._odds(0.06):
            tag = self._random.choice(["p", "div", "", ""])
            return self._several(1, 3, lambda: self._paragraph(tag)), "\n".join(
                self._lines
            )
        headline = self._words(2, 10)
        site = self._words(1, 3)
        article = self._story(headline) if self._odds(0.97) else ""
        if article.startswith("<article"):
            article = (
                self._some(0.2, lambda: self._blurb("sidebar", 40))
                + article
                + self._some(0.3, self._afterword)
            )
        if (
            self._style == "tags"
            and not article.startswith("<main")
            and self._odds(0.4)
        ):
            article = f"<main>{article}{self._some(0.3, self._comments, self._sidebar)}</main>"
        else:
            article += self._some(0.3, self._advert, self._comments, self._form)
            article = self._bare(article) if self._odds(0.4) else article
        columns = [
            self._some(0.2, self._sidebar, self._menu),
            article,
            self._some(0.5, self._sidebar),
        ]
        if self._style != "tags" and self._odds(0.2):
            columns.append(self._some(0.5, lambda: self._blurb("sidebar", 60)))
            middle = f"<table><tr>{''.join(f'<td>{column}</td>' for column in columns)}</tr></table>"
        else:
            middle = (
                self._part("content", "".join(columns), "div")
                if self._odds(0.25)
                else "".join(columns)
            )
        top = self._some(0.2, self._notice) + self._some(0.7, self._header, self._menu)
        top += self._some(0.3, self._advert) + self._some(
            0.15, lambda: self._blurb("notice", 30)
        )
        bottom = (
            self._some(0.15, self._comments)
            + self._some(0.85, self._footer)
            + self._some(0.2, self._notice)
        )
        body = (
            top + middle + self._some(0.1, lambda: self._blurb("footer", 30)) + bottom
        )
        title = self._random.choice(
            [headline, f"{headline} | {site}", f"{site} - {headline}", site, ""]
        )
        html = f"<html><head><title>{title}</title></head><body>{self._bare(body) if self._odds(0.3) else body}"
        return html, "\n".join(self._lines)

    def _odds(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self._odds(probability))

    def _several(self, min_count: int, max_count: int, builder) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int, zone: str | None = None) -> str:
        n_words = round(min_words * (max_words / min_words) ** self._random.random())
        words = [
            "".join(self._random.choices("aeinorst", k=self._random.randint(2, 9)))
            for _ in range(n_words)
        ]
        if zone and self._odds(0.5):
            words.append(self._random.choice(STOCK_PHRASES[zone]))
        return " ".join(words).capitalize()

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _wrap(self, inner: str, *tags: str) -> str:
        tag = self._random.choice(tags)
        return f"<{tag}>{inner}</{tag}>"

    def _bare(self, inner: str) -> str:
        if self._odds(0.4):
            return self._wrap(inner, "div", "div", "section")
        return f'<div class="c{self._random.randrange(100)}">{inner}</div>'

    def _part(self, zone: str, inner: str, tag: str | None = None) -> str:
        """Wrap a zone in the page's markup style. Even well-structured pages leave a few zones unmarked."""
        if self._style == "bare" or self._odds(0.1):
            return self._bare(inner)
        tag = tag or (
            SECTIONING_TAGS.get(zone, "div") if self._style == "tags" else "div"
        )
        if tag in SECTIONING_TAGS.values():
            return f"<{tag}>{inner}</{tag}>"
        name = self._random.choice(" ".join(ZONE_WORDS[zone]).split())
        name = self._in_a_phrase(name) if self._odds(0.25) else name
        return f'<{tag} {"class" if self._odds(0.8) else "id"}="{name}">{inner}</{tag}>'

    def _in_a_phrase(self, word: str) -> str:
        return "-".join(self._random.sample([word, self._words(1, 1).lower()], 2))

    def _everyday_word(self) -> str:
        return self._random.choice(_GENERIC_WORDS)

    def _anchor(self) -> str:
        """Generate an ``id`` attribute for an article section, often using a word that also names a page zone."""
        word = self._everyday_word() if self._odds(0.6) else self._words(1, 1)
        return f'id="{self._in_a_phrase(word) if self._odds(0.6) else word}"'

    def _chapter(self, tag: str, wrapper: str) -> str:
        heading = (
            self._line(self._words(1, 5), self._random.choice(["h2", "h2", "h3"]))
            if self._odds(0.85)
            else ""
        )
        return (
            f"<{wrapper} {self._anchor()}>{heading}{self._passage(tag, 3)}</{wrapper}>"
        )

    def _misnamed(self, article: str) -> str:
        """Wrap an article in a container with a generic, potentially misleading CMS-style class name."""
        generic_word = self._everyday_word()
        content_word = self._random.choice(ZONE_WORDS["content"][0].split())
        phrase = self._in_a_phrase(generic_word)
        class_name = self._random.choice(
            [
                generic_word,
                phrase,
                f"{generic_word}-{content_word}",
                f"{content_word} {phrase}",
            ]
        )
        tag = "article" if self._style == "tags" and self._odds(0.7) else "div"
        return f'<{tag} class="{class_name}">{article}</{tag}>'

    def _links(self, max_words: int) -> str:
        if self._odds(0.7):
            return self._wrap(
                self._several(2, 6, lambda: f"<li>{self._link(max_words)}</li>"),
                "ul",
                "ul",
                "ol",
            )
        return self._wrap(
            self._several(2, 6, lambda: f"{self._link(max_words)} | "),
            "div",
            "p",
            "span",
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(3))

    def _header(self) -> str:
        site_name = self._wrap(
            self._link() if self._odds(0.5) else self._words(1, 3),
            "h1",
            "h2",
            "div",
            "span",
        )
        tagline = self._some(0.4, lambda: self._wrap(self._words(3, 15), "p", "div"))
        return self._part("header", site_name + tagline + self._some(0.4, self._menu))

    def _blurb(self, zone: str, max_words: int) -> str:
        text = f"{self._words(3, max_words, zone)}. {self._some(0.4, self._link)}"
        return self._wrap(text, "p", "p", "div", "span", "span")

    def _footer(self) -> str:
        blurbs = self._several(1, 2, lambda: self._blurb("footer", 50))
        return self._part("footer", self._some(0.4, lambda: self._links(3)) + blurbs)

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._blurb("notice", 60)
            + self._some(0.5, lambda: "<button>Accept</button>"),
        )

    def _advert(self) -> str:
        return self._part(
            "advert", self._blurb("advert", 25) if self._odds(0.7) else self._link(15)
        )

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 3)}</label><input><button>{self._words(1, 2)}</button>"
        return (
            f"<form>{self._some(0.6, lambda: self._blurb('form', 25))}{fields}</form>"
        )

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            inner = self._wrap(self._link(8), "h3", "h4", "div") + self._blurb(
                "sidebar", 40
            )
            return self._wrap(
                inner, "div", "article" if self._style == "tags" else "div"
            )

        def build_widget() -> str:
            heading = self._some(
                0.7, lambda: self._wrap(self._words(1, 3, "sidebar"), "h2", "h3", "h4")
            )
            variants = [
                self._links(8),
                self._links(8),
                self._blurb("sidebar", 70),
                self._several(1, 3, build_teaser),
            ]
            return heading + self._random.choice(variants)

        return self._part("sidebar", self._several(1, 2, build_widget))

    def _afterword(self) -> str:
        """Generate prose that differs from the main content only by being outside the article element."""
        paragraphs = self._several(
            1, 2, lambda: self._wrap(f"{self._words(8, 60)}.", "p")
        )
        return self._bare(
            self._some(0.7, lambda: self._wrap(self._words(1, 3), "h2", "h3"))
            + paragraphs
        )

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "div", "li", "article" if self._style == "tags" else "div"]
        )
        author_tag = self._random.choice(["div", "p", "b", "h4", ""])
        text_tag = self._random.choice(["p", "p", "div"])

        def build_comment() -> str:
            author = self._link() if self._odds(0.3) else self._words(1, 3, "comments")
            paragraphs = self._several(
                1, 2, lambda: self._wrap(f"{self._words(4, 90)}.", text_tag)
            )
            return self._wrap(
                (author_tag and self._wrap(author, author_tag))
                + paragraphs
                + self._some(0.2, self._link),
                tag,
            )

        heading = self._some(
            0.7,
            lambda: self._wrap(
                "Comments" if self._odds(0.5) else self._words(1, 2), "h2", "h3"
            ),
        )
        thread = self._several(1, 5, build_comment)
        wrapper = "section" if self._style == "tags" else "div"
        return self._part(
            "comments",
            heading + (f"<ol>{thread}</ol>" if tag == "li" else thread),
            wrapper,
        )

    def _line(self, text: str, tag: str, attributes: str = "") -> str:
        """Record one block of article text and render it as HTML, sometimes with a link."""
        self._lines.append(text)
        link_end = (
            0 if self._odds(0.8) else int(len(text) * 0.8 * self._random.random() ** 2)
        )
        inner = f'<a href="/">{escape(text[:link_end])}</a>{escape(text[link_end:])}'
        return (
            f"<{f'{tag} {attributes}'.strip()}>{inner}</{tag}>"
            if tag
            else f"{inner}<br><br>"
        )

    def _paragraph(self, tag: str) -> str:
        phrase_zone = (
            self._random.choice(list(STOCK_PHRASES)) if self._odds(0.15) else None
        )
        text = (
            self._words(1, 12, phrase_zone)
            if self._odds(0.2)
            else self._words(10, 150, phrase_zone)
        )
        return self._line(
            text + self._random.choice([".", ".", ".", ".", ".", "?", ":", ""]), tag
        )

    def _structure(self) -> str:
        def build_items(tag: str, max_words: int) -> str:
            return self._several(
                2,
                4,
                lambda: self._line(
                    self._words(1, max_words) + "." * self._odds(0.3), tag
                ),
            )

        builders = [
            lambda: self._line(
                self._words(1, 8), self._random.choice(["h2", "h2", "h3", "h4", "h5"])
            ),
            lambda: self._line(
                self._words(1, 8),
                self._random.choice(["h2", "h3"]),
                self._some(0.5, self._anchor),
            ),
            lambda: self._wrap(build_items("li", 25), "ul", "ol"),
            lambda: self._wrap(self._paragraph("p"), "blockquote"),
            lambda: self._paragraph(self._random.choice(["blockquote", "pre"])),
            lambda: f"<table><tr>{build_items('th', 2)}</tr><tr>{build_items('td', 6)}</tr></table>",
            lambda: f"<figure><img>{self._line(self._words(3, 20), 'figcaption')}</figure>",
            lambda: f"<dl>{self._line(self._words(1, 3), 'dt')}{self._paragraph('dd')}</dl>",
        ]
        if self._style != "bare":
            builders += [
                lambda: self._paragraph("div"),
                lambda: self._bare(self._paragraph("p")),
                lambda: self._bare(self._bare(self._paragraph("p"))),
            ]
        return self._random.choice(builders)()

    def _passage(self, tag: str, max_blocks: int) -> str:
        boilerplate_builders = [self._advert, self._advert, self._menu, self._form]
        boilerplate_builders += (
            [] if self._style == "bare" else [self._sidebar, self._notice]
        )

        def build_block() -> str:
            structure = self._some(0.25, self._structure)
            return (
                structure
                + self._paragraph(tag)
                + self._some(0.08, self._random.choice(boilerplate_builders))
            )

        return self._several(1, max_blocks, build_block) + self._some(
            0.15, self._structure
        )

    def _split_story(self, header: str, tag: str) -> str:
        """Generate an article split across containers with the same class, with optional boilerplate between them."""
        opening_tag = (
            f'<div class="{self._random.choice(ZONE_WORDS["content"][0].split())}">'
        )

        def build_continuation() -> str:
            return f"{self._some(0.5, self._advert, self._sidebar)}{opening_tag}{self._passage(tag, 3)}</div>"

        return f"{opening_tag}{header}{self._passage(tag, 4)}</div>{self._several(1, 2, build_continuation)}"

    def _story(self, headline: str) -> str:
        tag = self._random.choice(["p", "p", "p", "p", "p", "p", "div", "div", ""])
        headline_tag = self._random.choice(["h1", "h1", "h1", "h1", "h2", tag])
        header = self._some(0.9, lambda: self._line(headline, headline_tag))
        if self._style != "bare" and self._odds(0.3):
            header += self._part(
                "byline", f"Posted by {self._link()}", self._random.choice(["p", "div"])
            )
        header = (
            self._part("header", header)
            if headline_tag != tag and self._odds(0.2)
            else header
        )
        lead = self._some(0.1, lambda: self._paragraph("p"))
        if self._style == "names" and self._odds(0.15):
            return self._split_story(header + lead, tag)
        if self._style != "bare" and self._odds(0.25):
            wrapper = self._random.choice(["section", "section", "div"])
            body = self._some(0.7, lambda: self._passage(tag, 3))
            body += self._several(1, 4, lambda: self._chapter(tag, wrapper))
            body += self._some(0.2, lambda: self._paragraph(tag))
        elif self._odds(0.25):
            wrapper = self._random.choice(["section", "div"])
            build_content = self._random.choice(
                [lambda: self._passage(tag, 3), lambda: self._paragraph(tag)]
            )
            body = self._several(
                2,
                5,
                lambda: self._wrap(build_content(), wrapper)
                + self._some(0.1, self._advert),
            )
        else:
            body = self._passage(tag, self._random.choice([1, 4, 8, 12]))
        body = lead + (self._part("content", body, "div") if self._odds(0.35) else body)
        footer = self._some(0.15, self._menu)
        if self._style != "bare":
            footer += self._some(0.12, self._footer, self._sidebar, self._comments)
        if self._style == "tags" and self._odds(0.25):
            return f"<main>{header}{body}{footer}</main>"
        if self._style != "bare" and self._odds(0.2):
            outer_header, inner_header = (
                (header, "")
                if headline_tag != tag and self._odds(0.4)
                else ("", header)
            )
            inner = inner_header + body + footer
            return outer_header + self._misnamed(
                self._part("content", inner, "div") if self._odds(0.4) else inner
            )
        if headline_tag != tag and self._odds(0.1):
            return header + self._part("content", body + footer)
        return (
            header + body + footer
            if self._odds(0.08)
            else self._part("content", header + body + footer)
        )
