"""Test leaf block parsing, the linear-chain CRF against brute-force enumeration, and extraction on held-out pages."""

import re
from html import unescape
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import jobs
from linkloom.llm.crf import WEIGHT_PENALTY, ChainModel, LabelledChains
from linkloom.llm.extraction import extract_main_text, main_text, train_extractor
from linkloom.llm.html_blocks import Page
from linkloom.llm.starter_pages import generate_starter_pages
from linkloom.workspace import create_small_df
from tests.llm.helpers import (
    index_by_key,
    generate_text,
    read_table_by_key,
    evaluate_column,
)

# The article, reader comments and notices below are synthetic test data.
TITLE = "Harbour wall to be rebuilt"
FIRST_PARAGRAPH = "The council voted on Tuesday to rebuild the old harbour wall, which lost a third of its length in the storms."
SECOND_PARAGRAPH = "Work is to begin in spring & last two years. Until then, boats will moor at the eastern quay, the mayor said."
THIRD_PARAGRAPH = "Fishers welcomed the plan, though some doubt that the quay can hold them all when the herring season begins."
COMMENT = "I have lived here for forty years and have heard this promised many times. I will believe it when I see it."
COOKIE_NOTICE = "We use cookies to improve your experience. By going on, you agree to our use of them."
ABOUT = "The Courier has reported on the coast and its people for a century, and is owned by its readers."
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Sport", "Weather")
)
BODY = f'<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH.replace("&", "&amp;").replace("eastern quay", "<a href=/q>eastern quay</a>")}</p>'
ARTICLE = [TITLE, FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH]
HTML_FRAGMENTS = [
    *'<p> </p> <li> <td> <tr> </ul> <h1> <nav> <main> <div> </div> <br> < " x &#1;'.split(),
    "<a href>",
]
HTML_FRAGMENTS += [
    "<span class=ad>",
    "<span hidden>",
    "</span>",
    "<x-nav>",
    "</x-nav>",
    "<div class=story>",
]

LAYOUTS = {
    "sectioning tags": f"""<header><h1>Courier</h1><nav><ul>{LINKS}</ul></nav></header>
        <div class="cookie-bar">{COOKIE_NOTICE}</div>
        <main><article><h1>{TITLE}</h1>{BODY}
        <div class="ad-slot">Buy new boots today and save.</div><p>{THIRD_PARAGRAPH}</p></article>
        <section id="comments"><h2>2 comments</h2><article><p>{COMMENT}</p></article><article><p>{COMMENT}</p></article>
        <form><textarea>Say something</textarea><button>Send</button></form></section></main>
        <aside><h3>About us</h3><p>{ABOUT}</p></aside><footer><p>{ABOUT}</p></footer>""",
    "class names": f"""<div class="page has-sidebar"><div id="topNav"><ul>{LINKS}</ul></div>
        <div class="left-sidebar"><p>{ABOUT}</div>
        <div class="post"><h1>{TITLE}</h1><div class="entry-content">{BODY}<p>{THIRD_PARAGRAPH}</p></div>
        <div class="comment-list"><div class="comment"><b>Kim</b><p>{COMMENT} {COMMENT} {COMMENT}</p></div></div></div>
        <div class="site-footer">{ABOUT}</div></div>""",
    "no marks": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2"><p>{COOKIE_NOTICE}</p></div>
        <div class="x3"><div class="x4"><h1>{TITLE}</h1>{BODY}<p>{THIRD_PARAGRAPH}</p></div>
        <div class="x5"><h3>Your views</h3><div><b>Kim</b><p>{COMMENT}</p></div>
        <div><b>Lee</b><p>{COMMENT}</p></div></div></div>
        <div class="x6"><h3>About us</h3><p>{ABOUT}</p></div><div class="x7">&copy; The Courier</div>""",
    "table": f"""<table><tr><td colspan=3><a href=/>Courier</a><tr><td><ul>{LINKS}</ul>
        <td><h2>{TITLE}</h2>{FIRST_PARAGRAPH}<br><br>
        {SECOND_PARAGRAPH}<br>\n<br>{THIRD_PARAGRAPH}<td><a href=/a>Boots on sale</a><tr><td colspan=3>Copyright The Courier</table>""",
    "one form": f"""<form id="everything"><div role="navigation"><ul>{LINKS}</ul></div>
        <div role="main"><h1>{TITLE}</h1>{BODY}
        <p style="display: none">{COOKIE_NOTICE}</p><p>{THIRD_PARAGRAPH}</p></div><div role="contentinfo">{ABOUT}</div></form>""",
    "insets": f"""<article><header><h1>{TITLE}</h1></header>{BODY}<aside><p>{ABOUT}</p></aside>
        <form><p>Get our stories every morning.</p><input></form><p>{THIRD_PARAGRAPH}</p><footer><ul>{LINKS}</ul></footer>
        <div class="comments"><p>{COMMENT}</p><p>{COMMENT}</p></div></article>""",
    "header left open": f"<div class=header><ul>{LINKS}</ul><main><h1>{TITLE}</h1>{BODY}<p>{THIRD_PARAGRAPH}</main>",
    "unmarked comments": f"""<main><article><h1>{TITLE}</h1>{BODY}<p>{THIRD_PARAGRAPH}</p></article>
        <section><h2>Your views</h2><p>{COMMENT}</p></section></main><footer>{ABOUT}</footer>""",
    "no heading": f"<div>{ABOUT}</div><article><p>{TITLE}</p>{BODY}<p>{THIRD_PARAGRAPH}</p></article>",
    "inline insets": f"""<article><h1>{TITLE}<span hidden>Edit</span></h1>{BODY}
        <ins class="ad-unit"><span>Buy new boots</span> today and save.</ins><p>{THIRD_PARAGRAPH}</p>
        <span class="sponsored">{ABOUT}</span></article>""",
    "custom elements": f"""<site-header><ul>{LINKS}</ul></site-header><cookie-notice>{COOKIE_NOTICE}</cookie-notice>
        <main><h1>{TITLE}</h1>{BODY}<p>{THIRD_PARAGRAPH}</p><comment-list><p>{COMMENT}<p>{COMMENT}</comment-list></main>
        <site-footer>{ABOUT}</site-footer>""",
    "split article": f"""<nav><ul>{LINKS}</ul></nav><div class="story"><h1>{TITLE}</h1>{BODY}</div>
        <div class="promo">Buy new boots today and save.</div><div class="story"><p>{THIRD_PARAGRAPH}</p></div>
        <div class="story"><h3><a href=/b>About us</a></h3><p>{ABOUT}</p></div>""",
    "misnamed article": f"""<nav><ul>{LINKS}</ul></nav><h1>{TITLE}</h1>
        <article class="top-story">{BODY}<p>{THIRD_PARAGRAPH}</p></article><footer>{ABOUT}</footer>""",
    "author's class": f"""<main><h1>{TITLE}</h1><article class="post author-kim">{BODY}<p>{THIRD_PARAGRAPH}</p></article></main>
        <div class="author-box"><p>{ABOUT}</p></div>""",
    "post in a widget": f"""<div class="widget PageList"><ul>{LINKS}</ul></div><div class="widget Blog">
        <div class="post"><h3>{TITLE}</h3><div class="post-body">{BODY}<p>{THIRD_PARAGRAPH}</p></div></div></div>
        <div class="widget Text"><h2>About us</h2><p>{ABOUT}</p></div>""",
    "words in values": f"""<article><h1>{TITLE}</h1><p title="the hidden class=ad">{FIRST_PARAGRAPH}</p>
        <p>{SECOND_PARAGRAPH.replace("boats", '<span title="a hidden cost; display: none">boats</span>')}</p>
        <script src=//cdn.example.org/a/>track(1)</script><p>{THIRD_PARAGRAPH}</p></article>""",
    "insets in a paragraph": f"""<article><h1>{TITLE}<svg><svg><text>1</text></svg><text>Icon</text></svg></h1>{BODY}
        <p>{THIRD_PARAGRAPH.replace("though", '<span class="ad">Buy <b>boots</b> now!</span> though')}</p></article>""",
    "named comments": f"""<main><h1>{TITLE}</h1>{BODY}<p>{THIRD_PARAGRAPH}</p>
        <article class="comment-body"><p>{COMMENT}</p><p>{COMMENT}</p></article>
        <section id="reader-comments"><h2>Reader comments</h2><p>{COMMENT}</p></section></main>""",
    "sponsor's message": f"""<main><h1>{TITLE}</h1>{BODY}<div class="sponsor-message"><p>{ABOUT}</p></div>
        <p>{THIRD_PARAGRAPH}</p></main>""",
    "article alone": f"<h1>{TITLE}</h1>{BODY}<p>{THIRD_PARAGRAPH}",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_starter_pages(spark))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<P>one <b>tw</b>o<p> three&nbsp;&lt;4&gt;\n&#233;&amp",
            ["one two", "three <4> é&"],
        ),
        ("a<br>b<br/> <br>c<hr>d</p>e", ["a b", "c", "d", "e"]),
        ("<div>a<div>b</div>c</span></div></div>d", ["a", "b", "c", "d"]),
        (
            '<title>t</title><script>"</p><p>x"</SCRIPT ><style>p{}</style>a<!-- <p>b -->c<svg/>d',
            ["acd"],
        ),
        (
            """<p title="a > b" lang='>'>1 < 2 <3<!DOCTYPE x><?y?></p><p class="cut""",
            ["1 < 2 <3"],
        ),
        (
            "<p>a <x-icon>b</x-icon> c<video src=v><p>d<object>e</object>",
            ["a b c", "d"],
        ),
        (
            "<p>a <span hidden>b<span>c</span>d</span>e<span style='display: none'>f<p>g",
            ["a e", "g"],
        ),
        (
            "<p><span class=ad>a</span> b</p> <span class=ad>c</span>d <span class=ad>e</span>",
            ["b", "c", "d"],
        ),
        (
            "a<svg><svg/><svg>b</svg>c</svg>d<object><object>e</object>f<script src='g'/>h",
            ["adfh"],
        ),
        ("a<!-- never closed <p>b", ["a"]),
        ("﻿ <script>never closed", []),
    ],
)
def test_parses_leaf_blocks(html, texts):
    assert [block.text for block in Page(html).blocks] == texts


def test_likelihood_gradient_and_decoding_match_brute_force():
    features = [["a"], ["a", "b"], ["c"], ["b", "c"], ["a"], ["c"]]
    transitions = ["x", "y", "x", "y", "x", "x"]
    labels = [True, False, False, True, True, False]
    chains = LabelledChains(features, transitions, labels, [4, 0, 2])
    for parameters in np.random.default_rng(0).normal(size=(10, 5)):
        model = ChainModel(
            dict(zip("abc", parameters[:3].tolist())),
            dict(zip("xy", parameters[3:].tolist())),
        )
        expected_loss = WEIGHT_PENALTY / 2 * parameters @ parameters
        for span in (slice(0, 4), slice(4, 6)):
            scores = {
                candidate: sum(
                    model.weights[name]
                    for label, names in zip(candidate, features[span])
                    if label
                    for name in names
                )
                + sum(
                    model.rewards[transition]
                    for (a, b), transition in zip(
                        pairwise(candidate), transitions[span][1:]
                    )
                    if a == b
                )
                for candidate in product([False, True], repeat=len(labels[span]))
            }
            expected_loss += (
                np.log(np.exp(list(scores.values())).sum())
                - scores[tuple(labels[span])]
            )
            assert tuple(model.decode(features[span], transitions[span])) == max(
                scores, key=scores.get
            )
        loss, gradient = chains.loss(parameters)
        assert loss == pytest.approx(expected_loss)
        numerical_gradient = [
            (chains.loss(parameters + 1e-6 * unit)[0] - loss) / 1e-6
            for unit in np.eye(5)
        ]
        assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    html = f"<!DOCTYPE html><html><head><title>{TITLE} - Courier</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_main_text(html, model).split("\n") == ARTICLE


@pytest.mark.parametrize(
    "name",
    [
        "costs",
        "side-effects",
        "discussion",
        "related-work",
        "legal-history",
        "binary-search",
        "cookie-recipes",
    ],
)
def test_keeps_article_sections_regardless_of_id(model, name):
    html = f"""<nav><ul>{LINKS}</ul></nav><article><h1>{TITLE}</h1>{BODY}
        <section id="{name}"><h2>What follows</h2><p>{THIRD_PARAGRAPH}</p></section>
        <h2 id="In_popular_culture">In popular culture</h2><p>{FIRST_PARAGRAPH}</p>
        <div class="related"><h2>More</h2><ul>{LINKS}</ul></div></article>
        <section id="discussion"><h2>Your views</h2><div><b>Kim</b><p>{COMMENT}</p></div></section>"""
    assert extract_main_text(html, model).split("\n") == [
        *ARTICLE[:3],
        "What follows",
        THIRD_PARAGRAPH,
        "In popular culture",
        FIRST_PARAGRAPH,
    ]


def test_handles_ties_duplicate_rows_and_extra_columns(spark, model):
    assert extract_main_text(FIRST_PARAGRAPH, ChainModel({"bias": 0.0}, {})) == ""
    pages_df = create_small_df(
        spark, [(FIRST_PARAGRAPH, "own")] * 2, "html STRING, text STRING"
    )
    assert (
        list(map(tuple, pages_df.select("text", main_text("html", model)).collect()))
        == [("own", FIRST_PARAGRAPH)] * 2
    )


def test_precision_and_recall_on_held_out_starter_pages(spark, model):
    pages = (
        generate_starter_pages(spark, 300, first_seed=10**6)
        .withColumn("found", main_text("html", model))
        .collect()
    )
    n_correct_chars = sum(
        len(line)
        for page in pages
        for line in set(page.found.split("\n")) & set(page.main_text.split("\n"))
    )
    for column in ("found", "main_text"):
        assert n_correct_chars > 0.95 * sum(
            len(page[column].replace("\n", "")) for page in pages
        )


def test_handles_edge_case_pages(spark, model):
    paragraphs = [f"{generate_text(n, 30)}." for n in range(5000)]
    cases = {
        None: "",
        "": "",
        f"<nav><ul>{LINKS}</ul></nav><footer>{ABOUT}</footer>": "",
        FIRST_PARAGRAPH: FIRST_PARAGRAPH,
        f"<article><p>{'<p>'.join(paragraphs)}": "\n".join(paragraphs),
        f"{'<div>' * 20_000}<article><p>{FIRST_PARAGRAPH}": FIRST_PARAGRAPH,
        "<a x='" * 50_000: "",
        "<svg>" * 50_000: "",
        "<svg><svg></svg>" * 50_000: "",
    }
    assert evaluate_column(spark, list(cases), main_text("text", model)) == list(
        cases.values()
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_subsequence_of_blocks(model, fragments):
    blocks = iter(block.text for block in Page("".join(fragments)).blocks)
    assert all(
        line in blocks
        for line in extract_main_text("".join(fragments), model).splitlines()
    )


def test_training_labels_determine_extracted_text(spark):
    def build_page(n):
        return f"<article><p>{generate_text(n, 30)}</p></article><footer>{generate_text(-n, 8)}</footer>"

    rows = [
        *((build_page(n), generate_text(-n, 8)) for n in range(1, 20)),
        (None, "a"),
        ("<p>a", None),
        ("", ""),
    ]
    footer_model = train_extractor(
        create_small_df(spark, rows, "html STRING, main_text STRING")
    )
    assert extract_main_text(build_page(99), footer_model) == generate_text(-99, 8)
    assert (
        extract_main_text(
            build_page(99),
            train_extractor(
                create_small_df(spark, [], "html STRING, main_text STRING")
            ),
        )
        == ""
    )


def test_job_matches_reference(spark, sample_dir):
    actual = index_by_key(jobs.page_texts(spark, sample_dir), "page_id")
    for page_id, page in read_table_by_key(sample_dir, "pages", "page_id").items():
        blocks = re.split(
            "<p>|</h1>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        assert actual[page_id] == {
            "page_id": page_id,
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }
