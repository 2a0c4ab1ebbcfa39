"""Licenses declared after a label, as in ``SPDX-License-Identifier: MIT OR Apache-2.0`` or ``License: MIT``."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from linkloom.llm.license_templates import OPTIONAL_WORDS, Template
from linkloom.llm.patience import align

# Words allowed in an operand in addition to those of the license name.
IGNORABLE_WORDS = OPTIONAL_WORDS | {
    "generic",
    "international",
    "later",
    "licence",
    "only",
    "or",
    "unported",
}

_FIELD = re.compile(
    r"""\b(?: (?P<spdx> SPDX-License-Identifier ) | licen[cs]e ) ["']? [ \t]* [:=] [ \t]* ["']?
        (?P<expression> (?: (?! SPDX- | licen[cs]e: ) [\w \t()+-] | \.(?=\w) | ,(?=[ ]no|[ ]version) )+ )""",
    re.IGNORECASE | re.VERBOSE,
)
_TOKEN = r"(?!(?:and|or|with)(?![\w.+-]))[\w.,+-]+"
_OPERAND = re.compile(
    rf"\bwith +\S+|(?<![\w.+-])(?P<name>(?P<first>(?=\w){_TOKEN})(?: {_TOKEN})*)",
    re.IGNORECASE,
)
_OPERATOR = re.compile(r"[ \t()]*(?:with +\S+[ \t)]*)?(?:and|or)\b", re.IGNORECASE)
_WORD = re.compile(r"[^\W_]+")


class DeclaredLicense(NamedTuple):
    """A declared license, the fraction of its name that matched, and the name's span in code points."""

    license: str
    coverage: float
    start: int
    end: int


class LicenseFieldParser:
    """Matches each operand of a license expression against known license names."""

    def __init__(self, names: Sequence[Template]):
        self._names = [
            (name.license, _words(name.text), set(_words(name.required or name.text)))
            for name in names
        ]

    def read(self, text: str) -> Iterator[DeclaredLicense]:
        """Yield the declared licenses in text order. Unrecognized SPDX identifiers are reported verbatim."""
        for field in _FIELD.finditer(text) if self._names else ():
            group = "first" if field["spdx"] else "name"
            for operand in (
                match
                for match in _OPERAND.finditer(text, *field.span("expression"))
                if match[group]
            ):
                fallback = (operand[group], 1.0) if field["spdx"] else None
                if best_match := max(
                    self._fits(_words(operand[group])),
                    key=lambda candidate: candidate[1],
                    default=fallback,
                ):
                    yield DeclaredLicense(*best_match, *operand.span(group))
                if not _OPERATOR.match(text, operand.end(group)):
                    break

    def _fits(self, operand: list[str]) -> Iterator[tuple[str, float]]:
        """Yield ``(license, coverage)`` for names matching every non-ignorable word, so ``MIT-0`` doesn't match ``MIT``."""
        operand_words = set(operand)
        significant_words = operand_words - IGNORABLE_WORDS
        for license_id, name_words, required_words in self._names:
            if required_words <= operand_words and significant_words.issubset(
                name_words
            ):
                aligned_words = [operand[pos] for pos, _ in align(operand, name_words)]
                if (significant_words | required_words).issubset(aligned_words):
                    yield license_id, len(aligned_words) / len(name_words)


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())
