"""Column expressions for title normalization and fuzzy matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    array_remove,
    concat,
    concat_ws,
    levenshtein,
    lit,
    lower,
    overlay,
    regexp_replace,
    sequence,
    shiftright,
    sort_array,
    split,
    transform,
    translate,
    trim,
    xxhash64,
)

# Maps accented Latin letters to their base letters using NFD decomposition.
_UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x250))
    if (plain := unicodedata.normalize("NFD", letter)[0]) != letter
}


def normalize_title(title: Column | str) -> Column:
    """Trim a title, replace the remaining spaces with underscores, and lowercase it."""
    return lower(translate(trim(title), " ", "_"))


def strip_qualifier(title: Column | str) -> Column:
    """Remove a trailing parenthetical qualifier, such as ``_(film)``, from a title."""
    return regexp_replace(title, r"[_ ]\([^()]*+\)\z", "")


def sort_title_words(title: Column | str) -> Column:
    """Lowercase a title, strip accents and punctuation, and sort its words alphabetically."""
    unaccented = translate(
        normalize_title(title),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    words = split(regexp_replace(unaccented, r"[\p{M}']", ""), r"[^\p{L}\p{N}]++")
    return array_join(sort_array(array_remove(words, "")), "_")


def are_within_one_edit(left: Column | str, right: Column | str) -> Column:
    """Check whether two titles have a Levenshtein distance of at most 1 after normalization."""
    return levenshtein(normalize_title(left), normalize_title(right), 1) >= 0


def half_keys(text: Column, length: Column) -> Column:
    """Return hashed prefix and suffix blocking keys, sized as the halves of a ``length``-character string.

    A single edit leaves one half unchanged, so ``text`` shares at least one key with every string
    of that length within edit distance 1.
    """
    prefix_length = shiftright(length, 1)
    halves = {
        "left": F.left(text, prefix_length),
        "right": F.right(text, length - prefix_length),
    }
    return array(*(xxhash64(lit(side), length, half) for side, half in halves.items()))


def edit_index_keys(text: Column) -> Column:
    """Return index-side join keys: an exact-match key and one wildcard key per character position.

    Two strings are within edit distance 1 if and only if the index keys of one overlap the other's
    ``edit_probe_keys``, which turns an edit-distance search into an equi-join.
    """
    wildcard_keys = transform(
        _char_positions(text),
        lambda pos: _edit_key(_delete_char(text, pos), blank_at=pos),
    )
    return array_prepend(wildcard_keys, _edit_key(text))


def edit_probe_keys(text: Column) -> Column:
    """Return probe-side join keys matching all strings within one substitution, insertion or deletion."""
    insertion_keys = transform(
        sequence(lit(1), F.length(text) + 1), lambda pos: _edit_key(text, blank_at=pos)
    )
    deletion_keys = transform(
        _char_positions(text), lambda pos: _edit_key(_delete_char(text, pos))
    )
    return concat(edit_index_keys(text), insertion_keys, deletion_keys)


def _edit_key(text: Column, blank_at: Column | int = 0) -> Column:
    return concat_ws(":", lit(blank_at), text)


def _char_positions(text: Column) -> Column:
    return F.slice(sequence(lit(0), F.length(text)), 2, F.length(text))


def _delete_char(text: Column, pos: Column) -> Column:
    return overlay(text, lit(""), pos, 1)
