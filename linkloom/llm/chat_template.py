"""Render conversation turns as a single string and parse them back, escaping content to prevent token injection."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that renders each turn as ``turn_start``, role, newline, text, ``turn_end`` and newline.

    Both markers share a two-character prefix, ``<|`` by default, with the tokenizer's other special tokens. Content
    is escaped by inserting a backslash wherever those two characters are separated by zero or more backslashes. So
    ``<|`` becomes ``<\|``, which in turn becomes ``<\\|``. All other content is unchanged.

    Attributes:
        turn_start: The marker that starts a turn.
        turn_end: The marker that ends a turn.
        learnt_roles: The roles whose text contributes to the training loss.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    learnt_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        prefix = self.turn_start[:2]
        if len(set(prefix) - {"\\", "\n"}) < 2 or not self.turn_end.startswith(prefix):
            raise ValueError(
                "Both markers must begin with the same two different characters, such as <|"
            )

    def escape(self, content: str) -> str:
        """Escape the content so that it contains no special tokens."""
        return self._opening.sub(r"\1\\\2", content)

    def unescape(self, escaped: str) -> str:
        """Reverse ``escape`` to restore the original content."""
        return self._opening.sub(
            lambda match: match[1] + match[2].removeprefix("\\"), escaped
        )

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render ``(role, text)`` turns, returning the text and its ``(start, end)`` loss spans in code points."""
        segments, loss_spans, offset = [], [], 0
        for role, text in turns:
            encoded_role = role.replace("%", "%25").replace("\n", "%0A")
            header = f"{self.turn_start}{self.escape(encoded_role)}\n"
            body = self.escape(text)
            if role in self.learnt_roles:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            segments.append(f"{header}{body}{self.turn_end}\n")
            offset += len(segments[-1])
        return "".join(segments), loss_spans

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse rendered text back into ``(role, text)`` turns."""
        turns = []
        for segment in rendered.split(f"{self.turn_end}\n")[:-1]:
            header, _, body = segment.removeprefix(self.turn_start).partition("\n")
            turns.append(
                (
                    self.unescape(header).replace("%0A", "\n").replace("%25", "%"),
                    self.unescape(body),
                )
            )
        return turns

    @cached_property
    def _opening(self) -> re.Pattern:
        first, second = map(re.escape, self.turn_start[:2])
        return re.compile(rf"({first})(\\*{second})")
