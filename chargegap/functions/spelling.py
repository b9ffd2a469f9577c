"""Join keys for fuzzy name matching with an equi-join."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    flatten,
    least,
    left,
    length,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}
_NUM_SEGMENTS = 4


def fold_case_and_accents(name: Column) -> Column:
    """Lowercase the name and strip accents from Latin letters."""
    return translate(
        lower(name), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )


def normalise_alphanumeric(name: Column) -> Column:
    """Lowercase the name, strip accents and keep only letters and digits."""
    return regexp_replace(fold_case_and_accents(name), r"[^\p{L}\p{N}]+", "")


def remove_stop_words(name: Column) -> Column:
    """Remove stop words, which listings include inconsistently."""
    return regexp_replace(name, r"(?i)\b(?:the|and|at|of)\b", " ")


def extract_designators(name: Column) -> Column:
    """Extract the numbers and single letters that distinguish "Deck B #2" from "Deck C #3"."""
    return regexp_extract_all(
        lower(name), lit(r"(\d++|(?<![\p{L}'’])\p{L}(?![\p{L}'’]))")
    )


def single_edit_patterns(word: Column, position: Column) -> Column:
    """Return the word's edit patterns at a position from 1 to its length plus 1; some may be null.

    Two distinct words share a pattern if and only if they are one edit apart: a substitution,
    deletion or adjacent transposition of letters. Digits must match exactly.
    """

    def has_letters(count: int) -> Column:
        return substring(word, position, count).rlike(rf"\D{{{count}}}")

    wildcard = lit("?")
    transposed = overlay(word, reverse(substring(word, position, 2)), position)
    return array(
        overlay(word, wildcard, position, 0),
        when(has_letters(1), overlay(word, wildcard, position)),
        when(has_letters(2), overlay(least(word, transposed), lit("~"), position, 0)),
    )


def typo_blocking_keys(word: Column) -> Column:
    """Return eight blocking keys; words at most one edit apart share at least one.

    Each key hashes the prefix and suffix around one quarter of the word. The quarters overlap by
    one character, so any edit falls within one of them. Their boundaries are computed for both
    the word's length and its length minus one.
    """

    def build_keys(last_index: Column) -> Column:
        def hash_without_segment(segment: Column) -> Column:
            start, end = (
                (last_index * i / _NUM_SEGMENTS).cast("int")
                for i in (segment, segment + 1)
            )
            return xxhash64(
                last_index, segment, left(word, start), right(word, last_index - end)
            )

        return transform(lit(list(range(_NUM_SEGMENTS))), hash_without_segment)

    return flatten(transform(array(length(word) - 1, length(word) - 2), build_keys))
