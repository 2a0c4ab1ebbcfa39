"""Tests for extraction on layouts and class/ID names absent from the starter pages and other tests. All text is synthetic."""

from itertools import product

from linkloom.llm.extraction import extract_main_text, train_extractor
from linkloom.llm.starter_pages import generate_starter_pages
from tests.llm.helpers import generate_text

SUBJECTS = [
    "market-share",
    "rail_network",
    "Social_impact",
    "head-injuries",
    "informed-consent",
    "top",
    "methods",
]
LINKS = "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a></li>' for n in range(5))

PAGE_TEMPLATES = {
    "encyclopedia": """<div id="panel"><ul>{links}</ul></div><div id="content"><h1 id="firstHeading">{title}</h1>
        <div class="parser-output">{body}</div></div><div id="footer">{blurb}</div>""",
    "manual": """<div class="wy-grid"><nav class="wy-nav-side"><ul>{links}</ul></nav><div class="rst-content">
        <div role="main" class="document"><h1>{title}</h1>{body}</div><footer><p>{blurb}</p></footer></div></div>""",
    "magazine": """<div class="masthead"><ul>{links}</ul></div><div class="hero"><h1>{title}</h1></div>
        <article class="lead-story trending-now">{body}</article><div class="most-popular"><ul>{links}</ul></div>""",
    "weblog": """<div id="primary"><article class="post-7 type-post comments-open hentry"><h2 class="entry-title">
        {title}</h2><div class="entry-content">{body}<div class="sharedaddy"><ul>{links}</ul></div></div></article>
        <div id="respond"><h3>Your turn</h3><form><p>{blurb}</p></form></div></div>
        <div id="secondary" class="widget-area"><section class="widget widget_text"><p>{blurb}</p></section></div>""",
    "journal": """<header><ul>{links}</ul></header><main><h1>{title}</h1><div class="c-fulltext">{body}</div>
        <div class="c-recommended-reading"><h2>Also</h2><ul>{links}</ul></div></main>
        <div class="legal">{blurb}</div>""",
    "agency": """<div class="usa-banner"><p>{blurb}</p></div><div class="grid-row"><div class="sidenav"><ul>{links}</ul>
        </div><div class="search-result-detail"><h1>{title}</h1>{body}</div></div>""",
}
SECTION_TEMPLATES = [
    '<section id="{name}"><h2>{heading}</h2><p>{text}</p></section>',
    '<h2 id="{name}">{heading}</h2><p>{text}</p>',
    '<div class="section" id="{name}"><h3>{heading}</h3><p>{text}</p></div>',
]


def compute_exact_match_rates(model):
    """Return the fraction of pages extracted exactly for each page layout."""
    match_rates = dict.fromkeys(PAGE_TEMPLATES, 0.0)
    for n, (layout, section, section_id) in enumerate(
        product(PAGE_TEMPLATES, SECTION_TEMPLATES, SUBJECTS)
    ):
        title = generate_text(f"title {n}", 5)
        heading = generate_text(f"heading {n}", 2)
        first, second, text, blurb = (
            f"{generate_text(f'{n} {part}', 20 + (n + 9 * part) % 40)}."
            for part in range(4)
        )
        body = f"<p>{first}</p><p>{second}</p>{section.format(name=section_id, heading=heading, text=text)}"
        html = f"<title>{title}</title>{PAGE_TEMPLATES[layout].format(links=LINKS, title=title, body=body, blurb=blurb)}"
        is_exact = extract_main_text(html, model).split("\n") == [
            title,
            first,
            second,
            heading,
            text,
        ]
        match_rates[layout] += is_exact / len(SECTION_TEMPLATES) / len(SUBJECTS)
    return match_rates


def test_most_pages_are_extracted_exactly(spark):
    assert (
        sum(
            compute_exact_match_rates(
                train_extractor(generate_starter_pages(spark))
            ).values()
        )
        / len(PAGE_TEMPLATES)
        > 0.85
    )
