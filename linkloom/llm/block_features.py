"""Extract sequence model features for each leaf block from its ancestors, page position and text."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

from linkloom.llm.html_blocks import Block, Element, Page
from linkloom.llm.zones import ZoneLabel

# Words that are typical of the boilerplate around an article.
CUE_WORDS = re.compile(
    r"©|\b(?:advertisement|comments?|cookies?|copyright|log in|newsletter|posted|privacy|read more|related|reply"
    r"|rights reserved|says|share|sign (?:in|up)|sponsored|subscribe|wrote)\b"
)

CONTENT_TAGS = frozenset({"article", "main"})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Elements that structure body text without starting a separate section.
TEXT_STRUCTURES = frozenset(
    {"blockquote", "dd", "dl", "figure", "li", "ol", "table", "tr", "ul"}
)

_SHORT_TEXT_CHARS = 250
_MAX_TEXT_STRUCTURE_DEPTH = 8


class _Context(NamedTuple):
    """An element's inherited state: ancestor tags, explicit non-content zones and the innermost zone."""

    tags: frozenset[str]
    asides: frozenset[str]
    nearest: str
    in_content: bool


def extract_block_features(page: Page) -> tuple[list[list[str]], list[str]]:
    """Return each block's feature names and the type of transition from the previous block."""
    if not page.blocks:
        return [], []
    outline = _PageOutline(page)
    features, transitions = [], []
    for index, (block, container) in enumerate(
        zip(page.blocks, outline.holders, strict=True)
    ):
        tag = block.element.tag
        parent = block.element.parent
        zone = outline.zone_of(index)
        place = outline.place_of(index)
        features.append(
            [
                *_context_features(outline.contexts[block.element]),
                *_layout_features(
                    tag, parent and parent.tag, zone, place, outline.side_of(index)
                ),
                *_text_features(block, tag, place, zone),
                *outline.hint_features(index),
                f"holder_links={int(4 * outline.link_share(container))}",
                f"holder_share={int(4 * outline.text_share(container))}",
                f"holder={container.tag},{place}",
                f"blocks={min(len(page.blocks), 4)}",
            ]
        )
        transitions.append(outline.step_to(index))
    return features, transitions


@lru_cache(maxsize=4096)
def _context_features(context: _Context) -> list[str]:
    return [
        *(f"in={tag}" for tag in sorted(context.tags)),
        *(f"aside={zone}" for zone in sorted(context.asides)),
        f"nearest={context.nearest}",
    ]


@lru_cache(maxsize=4096)
def _layout_features(
    tag: str, parent: str | None, zone: str, place: str, side: str
) -> list[str]:
    return [
        "bias",
        f"tag={tag}",
        f"parent={parent}",
        f"zone={zone}",
        f"place={place}",
        f"headline={side}",
        f"tag,zone={tag},{zone}",
        f"tag,place={tag},{place}",
        f"zone,place={zone},{place}",
        f"headline,place={side},{place}",
    ]


def _text_features(block: Block, tag: str, place: str, zone: str) -> list[str]:
    text = block.text
    has_cue = (
        len(text) <= _SHORT_TEXT_CHARS and CUE_WORDS.search(text.lower()) is not None
    )
    ending = "stop" if text[-1] in '.!?。"”' else "colon" if text[-1] == ":" else "open"
    return _format_text_features(
        min(len(text).bit_length(), 10),
        -(-3 * block.link_chars // len(text)),
        ending,
        has_cue,
        tag,
        place,
        zone,
    )


@lru_cache(maxsize=16384)
def _format_text_features(
    length: int, links: int, ending: str, cue: bool, tag: str, place: str, zone: str
) -> list[str]:
    tag_type = "heading" if tag in HEADINGS else tag
    return [
        f"length={length}",
        f"length,tag={length // 2},{tag_type}",
        f"links={links}",
        f"links,tag={links},{tag_type}",
        f"ending,tag={ending},{tag_type}",
        f"cue={cue}",
        f"cue,tag,place,zone={cue},{tag_type},{place},{zone}",
    ]


class _PageOutline:
    """Structural landmarks of a non-empty page, used to classify each block's position.

    Attributes:
        contexts: The inherited context of each non-empty element.
        hinted: For each non-empty element, the innermost enclosing element with an uncertain zone label, or None.
        holders: For each block, the container whose body text it belongs to.
        headline: The index of the block most likely to be the article's heading, or None.
        core: The element with the most body text, excluding links and asides.
        story: The lowest common ancestor of the headline and core, or the core if that would be the whole page.
        frames: The innermost elements enclosing the story that are labelled content by tag and by any signal.
        continued: The indices of blocks in the other parts of an article split across matching containers.
    """

    def __init__(self, page: Page):
        self._page = page
        self._chars = list(
            accumulate((len(block.text) for block in page.blocks), initial=0)
        )
        self._link_chars = list(
            accumulate((block.link_chars for block in page.blocks), initial=0)
        )
        text_elements = (
            element for element in page.elements[1:] if element.start < element.end
        )
        self._marks = {element: element.mark for element in text_elements}
        self._zones = {
            element: _get_explicit_zone(label) for element, label in self._marks.items()
        }
        self._shapes: dict[Element, str] = {}
        self.contexts = self._find_contexts()
        self.hinted = self._find_hinted(lambda _: True)
        self.holders = self._find_holders()
        self.headline = self._find_headline()
        self.core = self._find_core()
        self.story = self._find_story()
        self._beside_core = self._find_hinted(
            lambda element: not self._holds_the_story(element)
        )
        self.frames = self._find_frames()
        self.continued = {
            index
            for part in self._find_other_parts()
            for index in range(part.start, part.end)
        }

    def text_share(self, element: Element) -> float:
        return (self._chars[element.end] - self._chars[element.start]) / self._chars[-1]

    def link_share(self, element: Element) -> float:
        link_chars = self._link_chars[element.end] - self._link_chars[element.start]
        return link_chars / (self._chars[element.end] - self._chars[element.start])

    def zone_of(self, index: int) -> str:
        context = self.contexts[self._page.blocks[index].element]
        if context.asides:
            return "aside"
        for label_source, frame in self.frames.items():
            if (
                frame
                and not frame.start <= index < frame.end
                and index not in self.continued
            ):
                return f"outside_{label_source}"
        return "content" if context.in_content else "plain"

    def place_of(self, index: int) -> str:
        core, container = self.core, self.holders[index]
        if core.start <= index < core.end:
            return f"core{max(0, min(container.depth - core.depth, 2))}"
        if index in self.continued:
            return "continued"
        side = "before" if index < core.start else "after"
        if self.story.start <= index < self.story.end:
            return "twin" if _are_matching_siblings(container, core) else f"just_{side}"
        return side

    def hint_features(self, index: int) -> list[str]:
        """Return features that combine an uncertain enclosing zone label with the evidence for or against it."""
        block_element = self._page.blocks[index].element
        element = self._beside_core[block_element]
        if element is None:
            return ["hint=around_story" if self.hinted[block_element] else "hint=none"]
        (zone, uncertainty), shape = self._marks[element], self._shape_of(element)
        frame = self.frames["name"] or self.story
        place = "within" if frame.start <= index < frame.end else "beyond"
        return [
            f"hint={uncertainty},{place}",
            f"hint,zone={uncertainty},{zone}",
            f"hint,shape={uncertainty},{shape},{place}",
            f"hint,tag={uncertainty},{element.tag},{place}",
            f"shape,zone={shape},{zone}",
        ]

    def side_of(self, index: int) -> str:
        if self.headline is None:
            return "none"
        return (
            "at"
            if index == self.headline
            else "after" if index > self.headline else "before"
        )

    def step_to(self, index: int) -> str:
        """Classify the transition from the previous block. Neighbours correlate weakly across an aside boundary."""
        block = self._page.blocks[index]
        previous = self._page.blocks[index - 1]
        if self.contexts[block.element].asides - {"header"} != self.contexts[
            previous.element
        ].asides - {"header"}:
            return "edge"
        if self._beside_core[block.element] is not self._beside_core[previous.element]:
            return "hinted_edge"
        same_container = self.holders[index] is self.holders[index - 1]
        return f"{min(block.element.depth - block.fork_depth, 3)},{'within' if same_container else 'across'}"

    def _find_hinted(
        self, predicate: Callable[[Element], bool]
    ) -> dict[Element, Element | None]:
        hinted = {self._page.elements[0]: None}
        for element, label in self._marks.items():
            hinted[element] = (
                element
                if label and label.doubt and predicate(element)
                else hinted[element.parent]
            )
        return hinted

    def _holds_the_story(self, element: Element) -> bool:
        """Return whether an element contains the core, and contains or closely follows the headline, if any."""
        is_near_headline = (
            self.headline is None or element.start - 3 <= self.headline < element.end
        )
        return (
            is_near_headline
            and element.start <= self.core.start
            and self.core.end <= element.end
        )

    def _shape_of(self, element: Element) -> str:
        """Classify an element's layout. After its heading, a "chapter" has direct text and a "box" has nested text."""
        if element not in self._shapes:
            blocks = self._page.blocks
            is_single_block = element.end - element.start == 1
            if self.link_share(element) > 0.5:
                shape = "links"
            elif blocks[element.start].element.tag not in HEADINGS:
                shape = "line" if is_single_block else "lines"
            elif is_single_block:
                shape = "heading"
            else:
                shape = (
                    "chapter"
                    if self.holders[element.start + 1].start <= element.start
                    else "box"
                )
            self._shapes[element] = shape
        return self._shapes[element]

    def _find_contexts(self) -> dict[Element, _Context]:
        descendant_labels = defaultdict(set)
        for element, zone in reversed(self._zones.items()):
            own_labels = (
                (zone, element.tag) if element.tag in ("h1", "main") else (zone,)
            )
            descendant_labels[element.parent].update(
                descendant_labels.get(element, ()), own_labels
            )
        contexts = {
            self._page.elements[0]: _Context(frozenset(), frozenset(), "none", False)
        }
        for element, zone in self._zones.items():
            tags, asides, nearest, in_content = contexts[element] = contexts[
                element.parent
            ]
            if zone == "content":
                nearest, in_content = zone, True
            elif zone and self._wraps_the_article(element, descendant_labels[element]):
                continue
            elif zone:
                nearest, asides = zone, asides | {zone}
            contexts[element] = _Context(
                tags | {element.tag}, asides, nearest, in_content
            )
        return contexts

    def _wraps_the_article(self, element: Element, descendant_labels: set[str]) -> bool:
        """Whether an element only looks like an aside, as a form around the page or a header left open does."""
        zone = self._zones[element]
        text_ratio = self.text_share(element)
        has_headline = (
            "h1" in descendant_labels
            and text_ratio > 0.5
            and (zone != "header" or "content" in descendant_labels)
        )
        return (
            "main" in descendant_labels
            or has_headline
            or "content" in descendant_labels
            and text_ratio > 0.9
            and zone != "comments"
        )

    def _find_holders(self) -> list[Element]:
        """Find each block's container, skipping lists, quotes, tables and matching wrappers of adjacent paragraphs."""
        parents = [
            (
                element.parent
                if element.parent
                and (element.end - element.start == 1 or element.tag == "p")
                else element
            )
            for element in (block.element for block in self._page.blocks)
        ]
        containers = []
        for index, container in enumerate(parents):
            neighbours = (
                parents[max(index - 1, 0) : index + 2]
                if container.end - container.start == 1
                else ()
            )
            if any(
                other.end - other.start == 1
                and _are_matching_siblings(container, other)
                for other in neighbours
            ):
                container = container.parent
            for _ in range(_MAX_TEXT_STRUCTURE_DEPTH):
                if container.tag not in TEXT_STRUCTURES:
                    break
                container = container.parent
            containers.append(container)
        return containers

    def _find_headline(self) -> int | None:
        title, scores = self._page.title, {}
        for index, block in enumerate(self._page.blocks):
            tag = block.element.tag
            context = self.contexts[block.element]
            if tag not in HEADINGS or context.asides - {"header"}:
                continue
            starts_content = context.in_content and index == self.holders[index].start
            if tag == "h1" or starts_content or block.text in title:
                signals = (
                    context.in_content or not context.asides,
                    tag == "h1",
                    title.startswith(block.text),
                )
                scores[index] = (
                    2 * sum(signals)
                    + starts_content
                    + (block.text in title)
                    - 2 * (block.link_chars > 0)
                )
        return max(scores, key=scores.get, default=None)

    def _find_core(self) -> Element:
        """Find the element with the highest weighted text length.

        Text is penalised under an uncertain label, boosted in a content zone, and boosted more just below the headline.
        """
        scores = defaultdict(float)
        for block, container in zip(self._page.blocks, self.holders, strict=True):
            context = self.contexts[block.element]
            if not context.asides:
                text_score = (len(block.text) - block.link_chars) * (
                    3 if context.in_content else 1
                )
                hinted = self.hinted[block.element]
                text_score /= (
                    4 if hinted and self._marks[hinted].doubt != "overruled" else 1
                )
                scores[container] += (
                    text_score if block.element.tag != "div" else text_score / 2
                )
                scores[container.parent or container] += text_score / 4
        if self.headline is not None:
            for element in scores:
                if element.start - 2 <= self.headline <= element.start + 1:
                    scores[element] *= 6
        return max(scores, key=scores.get, default=self._page.elements[0])

    def _find_story(self) -> Element:
        story = self.core
        while (
            self.headline is not None and not story.start <= self.headline < story.end
        ):
            story = story.parent
        is_whole_page = (
            story.end - story.start == len(self._page.blocks)
            and story.tag not in CONTENT_TAGS
        )
        return self.core if is_whole_page else story

    def _find_frames(self) -> dict[str, Element | None]:
        by_tag = by_name = self.story
        while by_tag and by_tag.tag not in CONTENT_TAGS:
            by_tag = by_tag.parent
        while by_name and self._zones.get(by_name) != "content":
            by_name = by_name.parent
        return {"tag": by_tag, "name": by_name}

    def _find_other_parts(self) -> Iterator[Element]:
        """Yield the frame's matching siblings, except standalone articles and teasers led by a heading or link."""
        frame = self.frames["name"]
        if not frame or frame.tag in CONTENT_TAGS:
            return
        for sibling in (
            element for element in self._zones if _are_matching_siblings(element, frame)
        ):
            first = self._page.blocks[sibling.start]
            if (
                sibling.start == self.headline
                or first.element.tag not in HEADINGS
                and first.link_chars < len(first.text)
            ):
                yield sibling


def _get_explicit_zone(label: ZoneLabel | None) -> str | None:
    if label and label.doubt:
        return "content" if label.doubt == "overruled" else None
    return label and label.zone


def _are_matching_siblings(left: Element, right: Element) -> bool:
    return left is not right and (left.parent, left.tag, left.attributes) == (
        right.parent,
        right.tag,
        right.attributes,
    )
