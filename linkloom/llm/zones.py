"""Classify HTML elements into page zones by tag and attributes, and flag low-confidence labels."""

import re
from functools import lru_cache
from typing import NamedTuple

# Keywords that identify each zone in tags, roles, classes and ids: first strong keywords, which are rarely used
# otherwise, then weak keywords, which could also be the subject of an article or section.
ZONE_WORDS = {
    "comments": (
        "comment comments commentlist disqus",
        "discussion replies reply respond responses",
    ),
    "advert": (
        "ad ads adsense advert adverts advertisement promo sponsored",
        "advertising promotion sponsor",
    ),
    "notice": (
        "cookie dialog gdpr modal paywall popup",
        "alert banner consent cookies disclaimer notice overlay",
    ),
    "form": (
        "fieldset login newsletter signup subscribe",
        "button form search subscription",
    ),
    "menu": (
        "breadcrumb breadcrumbs menu nav navbar pager pagination",
        "crumbs navigation share sharing social tags",
    ),
    "sidebar": (
        "aside complementary sidebar",
        "popular rail recommended related side trending widget widgets",
    ),
    "footer": ("colophon contentinfo footer", "bottom copyright foot legal"),
    "byline": ("byline dateline", "author meta"),
    "header": ("header masthead topbar", "branding head logo top"),
    "content": ("article content entry main post story", ""),
}

# Words in class names and ids that only describe layout or position.
LAYOUT_WORDS = frozenset(
    """area articles bar block body box col column container inner item items left links list outer page panel posts
    right section site slot stories text thread unit wrap wrapper""".split()
)

# Elements whose id is usually an anchor for in-page links.
ANCHOR_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6", "p", "section"})

_STRONG_WORDS = frozenset(
    word for strong, _ in ZONE_WORDS.values() for word in strong.split()
)
_WORD_TO_ZONE = {
    word: zone
    for zone, keywords in ZONE_WORDS.items()
    for word in " ".join(keywords).split()
}
_ZONE_ORDER = list(ZONE_WORDS)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?|/\Z"""
)
_MODIFIER_PREFIX_PATTERN = re.compile(
    r"(?:align|border|category|has|margin|no|padding|tag|with)[-_]"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class ZoneLabel(NamedTuple):
    """A zone label. ``doubt`` gives the reason for low confidence, and is empty for a confident label.

    The reasons are ``everyday`` for a weak class keyword like ``related``, ``anchor`` for a weak id keyword, ``phrase``
    for a name with non-keywords, like ``related-work``, and ``overruled`` if the tag or another word indicates content.
    """

    zone: str
    doubt: str = ""


CONTENT = ZoneLabel("content")


def parse_attributes(attributes: str) -> dict[str, str]:
    """Map lowercased attribute names to values, keeping the first duplicate. A trailing slash gets the empty key."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(attributes))
    }


def is_self_closing(attributes: str) -> bool:
    """Return whether a start tag ends in a slash that is not part of an unquoted value."""
    return attributes.endswith("/") and "" in parse_attributes(attributes)


def is_hidden(attributes: str) -> bool:
    """Return whether an element is hidden by the ``hidden`` attribute or an inline style."""
    attrs = parse_attributes(attributes)
    return (
        "hidden" in attrs
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")) is not None
    )


def classify_element(tag: str, attributes: str) -> ZoneLabel | None:
    """Return an element's zone label, or None if nothing matches. Hidden elements are labeled ``notice``."""
    if not attributes:
        return _classify_by_names(tag, "", "", "")
    attrs = parse_attributes(attributes)
    if attrs.get("aria-hidden", "").lower() == "true" or is_hidden(attributes):
        return ZoneLabel("notice")
    return _classify_by_names(
        tag, *(attrs.get(name, "") for name in ("role", "class", "id"))
    )


@lru_cache(maxsize=4096)
def _classify_by_names(
    tag: str, role: str, classes: str, anchor: str
) -> ZoneLabel | None:
    """Classify by tag or role first, then by class names and id, preferring confident labels."""
    explicit_zones = {
        _WORD_TO_ZONE.get(word) for word in (tag, *role.lower().split())
    } - {None}
    if explicit_zones - {"content"}:
        return ZoneLabel(min(explicit_zones, key=_ZONE_ORDER.index))
    names = [
        name for name in classes.split() if not _MODIFIER_PREFIX_PATTERN.match(name)
    ] + [tag] * ("-" in tag)
    class_words = [_words(name) for name in names]
    anchor_words = _words(anchor)
    is_content = bool(explicit_zones) or any(
        _ends_with_content_word(words) for words in (*class_words, anchor_words)
    )
    labels = [
        label
        for words in class_words
        for label in _get_labels_for_name(words, "everyday", may_be_subject=is_content)
    ]
    labels += _get_labels_for_name(
        anchor_words, "anchor", may_be_subject=is_content or tag in ANCHOR_TAGS
    )
    if not labels:
        zones = (
            _WORD_TO_ZONE.get(word)
            for words in (*class_words, anchor_words)
            for word in words
        )
        return CONTENT if is_content or "content" in zones else None
    best = min(
        labels,
        key=lambda label: (
            label.doubt != "",
            label.doubt != "everyday",
            _ZONE_ORDER.index(label.zone),
        ),
    )
    return best._replace(doubt="overruled") if best.doubt and is_content else best


def _words(name: str) -> list[str]:
    return [
        word
        for word in map(str.lower, _WORD_PATTERN.findall(name))
        if word not in LAYOUT_WORDS
    ]


def _ends_with_content_word(words: list[str]) -> bool:
    """Check the last word, which determines the element type: ``top-story`` is content, ``post-author`` is not."""
    return bool(words) and _WORD_TO_ZONE.get(words[-1]) == "content"


def _get_labels_for_name(
    words: list[str], weak_reason: str, may_be_subject: bool
) -> list[ZoneLabel]:
    is_phrase = not all(word in _WORD_TO_ZONE for word in words)
    # A name ending in a comments or advert keyword is almost never the subject of a section.
    is_comments_or_ad = bool(words) and _WORD_TO_ZONE.get(words[-1]) in (
        "comments",
        "advert",
    )
    strong_words = (
        frozenset()
        if is_phrase and may_be_subject and not is_comments_or_ad
        else _STRONG_WORDS
    )
    return [
        ZoneLabel(
            _WORD_TO_ZONE[word],
            "" if word in strong_words else "phrase" if is_phrase else weak_reason,
        )
        for word in words
        if _WORD_TO_ZONE.get(word, "content") != "content"
    ]
