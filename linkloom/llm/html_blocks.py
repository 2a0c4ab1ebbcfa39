"""Parse a web page into leaf blocks: the text segments between block-level tags."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from linkloom.llm.zones import ZoneLabel, is_hidden, is_self_closing, classify_element

# Elements that break the flow of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table td
    th tr ul""".split()
)

# Inline elements that, like custom elements, are often styled as blocks, and the zones for which they count as blocks.
WRAPPER_TAGS = frozenset({"ins", "small", "span"})
BOXED_ZONES = frozenset(
    {"advert", "comments", "footer", "form", "menu", "notice", "sidebar"}
)

# Elements that contain only inline text.
PHRASING_CONTAINER_TAGS = frozenset(
    "caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre th".split()
)

# Elements whose content is excluded from the page text.
SKIPPED_TAGS = frozenset(
    "audio canvas iframe noembed noframes noscript object script select style svg template textarea title video".split()
)

# Skipped elements that extend to the end of the page if left unclosed.
RAW_TEXT_TAGS = frozenset({"script", "style", "textarea"})

# Skipped elements that may contain nested elements with the same tag.
NESTING_TAGS = frozenset({"object", "svg", "template"})

# Maps each start tag to the open elements it implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Every branch also matches truncated markup, so no input causes backtracking.
_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ( [^>=]* (?: = \s* (?: "[^"]*" | '[^']*' )? [^>=]* )* ) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]* >? )""",
    re.DOTALL | re.VERBOSE,
)
_SKIPPED_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in SKIPPED_TAGS
}
_NESTING_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?=[\s/>])([^<>]*)", re.IGNORECASE)
    for tag in NESTING_TAGS
}


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning the block indices ``[start, end)``. ``end`` is -1 while the element is open."""

    tag: str
    attributes: str
    parent: "Element | None"
    depth: int
    start: int
    end: int = -1
    written_tag: str | None = None

    @property
    def mark(self) -> ZoneLabel | None:
        """The page zone label inferred from the element's original tag and attributes."""
        return classify_element(self.written_tag or self.tag, self.attributes)


class Block(NamedTuple):
    """A leaf block. ``fork_depth`` is the depth of its lowest common ancestor with the previous block."""

    text: str
    link_chars: int
    element: Element
    fork_depth: int


class Page:
    """Parse any string, however malformed, into a ``title``, block-level ``elements`` (root first) and ``blocks``.

    Character references are decoded and whitespace is collapsed. A single ``<br>`` becomes a space, while two in a
    row end a block. Omitted end tags are inferred, and unmatched ones are ignored. A span or custom element whose
    name identifies a page zone is treated as a ``div`` unless it appears within inline text, where it is dropped
    if it is hidden or an advert.
    """

    def __init__(self, html: str):
        self.title = ""
        self.elements = [Element("body", "", None, 0, 0)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._never_closed: set[str] = set()
        self._nesting = set(NESTING_TAGS)
        self._wrappers: dict[str, list[Element | None]] = defaultdict(list)
        self._hidden_by: tuple[str, int] | None = None
        self._runs: list[str] = []
        self._link_chars = self._fork_depth = 0
        self._link_holder: Element | None = None
        self._after_break = False
        self._read(html.removeprefix("\ufeff"))

    def _read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP.search(html, position):
            start, end = markup.span()
            if start > position:
                self._add_text(html[position:start])
            position = end
            slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if tag in BLOCK_TAGS:
                self._end_block()
                self._hidden_by = None
                if slash:
                    self._end_element(tag)
                else:
                    self._start_element(tag, attributes)
            elif tag in WRAPPER_TAGS or "-" in tag:
                if slash:
                    self._end_wrapper(tag)
                elif not is_self_closing(attributes):
                    self._start_wrapper(tag, attributes)
            elif tag == "a":
                self._link_holder = (
                    None if slash or "href" not in attributes.lower() else self._current
                )
            elif tag == "br":
                self._add_break()
            elif (
                tag in _SKIPPED_END_TAG_PATTERNS
                and not slash
                and not is_self_closing(attributes)
            ):
                position = self._skip_content(tag, html, end)
        self._add_text(html[position:])
        self._end_block()
        while self._current:
            self._close()

    def _skip_content(self, tag: str, html: str, start: int) -> int:
        if tag in self._nesting:
            depth = 1
            for tag_match in _NESTING_TAG_PATTERNS[tag].finditer(html, start):
                depth += -1 if tag_match[1] else not is_self_closing(tag_match[2])
                if not depth:
                    return tag_match.start()
            # The tags are unbalanced on this page, so close each element at the next end tag instead.
            self._nesting.remove(tag)
        end_match = tag not in self._never_closed and _SKIPPED_END_TAG_PATTERNS[
            tag
        ].search(html, start)
        if not end_match:
            self._never_closed.add(tag)
            return len(html) if tag in RAW_TEXT_TAGS else start
        if tag == "title":
            self.title = " ".join(unescape(html[start : end_match.start()]).split())
        return end_match.start()

    def _add_text(self, text: str) -> None:
        if self._hidden_by:
            return
        text = unescape(text)
        if self._runs or text.strip():
            self._runs.append(text)
        self._after_break = self._after_break and text.isspace()
        if self._link_holder:
            self._link_chars += len(text.strip())

    def _add_break(self) -> None:
        if self._after_break:
            self._end_block()
        if self._runs:
            self._runs.append(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if not self._runs:
            return
        if text := " ".join("".join(self._runs).split()):
            self.blocks.append(
                Block(
                    text,
                    min(self._link_chars, len(text)),
                    self._current,
                    self._fork_depth,
                )
            )
            self._fork_depth = self._current.depth
        self._runs, self._link_chars = [], 0

    def _start_element(self, tag: str, attributes: str) -> None:
        tags_to_close = IMPLIED_END_TAGS.get(tag, ())
        while (
            self._current.tag in tags_to_close
            or self._current.tag == "p"
            and tag != "button"
        ):
            self._close()
        if tag != "hr":
            self._current = Element(
                tag,
                attributes,
                self._current,
                self._current.depth + 1,
                len(self.blocks),
            )
            self.elements.append(self._current)
            self._open_tags[tag] += 1

    def _end_element(self, tag: str) -> None:
        n_open = self._open_tags[tag]
        while n_open and self._open_tags[tag] == n_open:
            self._close()

    def _start_wrapper(self, tag: str, attributes: str) -> None:
        element = None
        label = classify_element(tag, attributes)
        is_standalone = (
            not self._runs and self._current.tag not in PHRASING_CONTAINER_TAGS
        )
        if (
            label
            and is_standalone
            and (label.zone in BOXED_ZONES or tag not in WRAPPER_TAGS)
        ):
            self._start_element("div", attributes)
            element = self._current
            element.written_tag = tag
        elif not self._hidden_by and (
            label == ZoneLabel("advert") or is_hidden(attributes)
        ):
            self._hidden_by = tag, len(self._wrappers[tag])
        self._wrappers[tag].append(element)

    def _end_wrapper(self, tag: str) -> None:
        if not self._wrappers[tag]:
            return
        element = self._wrappers[tag].pop()
        if self._hidden_by == (tag, len(self._wrappers[tag])):
            self._hidden_by = None
        while element and element.end < 0:
            self._end_block()
            self._close()

    def _close(self) -> None:
        element, self._current = self._current, self._current.parent
        element.end = len(self.blocks)
        self._open_tags[element.tag] -= 1
        self._fork_depth = min(self._fork_depth, element.depth - 1)
        if element is self._link_holder:
            self._link_holder = None
