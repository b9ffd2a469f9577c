"""Extract fixed-format personal data, other identifiers and their context patterns from a text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import xxhash

SEED_KINDS = ("email", "ip", "card", "phone")

# The optional domain and the lookbehind avoid rescanning long runs; they do not affect results.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CANDIDATE_LINE_TAIL = re.compile(r"[0-9@].*")
# Matches one token, or several digit groups separated by single spaces.
_TOKEN = re.compile(r"[\w@+(](?:[\w@.%+/()-]|(?<=[0-9)]) (?=[0-9(]))*+")
_MIN_IDENTIFIER_DIGITS = 5
_CONTEXT_WORD = re.compile(r"\w+|[^\w\s]+")
_CONTEXT_CHARS = 64
_DIGIT = re.compile("[0-9]")


class Mention(NamedTuple):
    """One occurrence of an identifier in a text."""

    kind: str | None  # None unless a seed format matches
    start: int
    end: int
    instance: int  # hash of the identifier; the raw value is never stored
    patterns: list[str]  # lexical context patterns, such as "call me on _"


def find_mentions(text: str) -> list[Mention]:
    """Return the seed entities in a text, plus other identifiers that do not overlap a seed."""
    mentions = []
    for line_match in _CANDIDATE_LINE_TAIL.finditer(text):
        offset = text.rfind("\n", 0, line_match.start()) + 1
        line = text[offset : line_match.end()]
        seeds = list(_find_seeds(line))
        for kind, start, end in [*seeds, *_find_other_identifiers(line, seeds)]:
            identifier_hash = xxhash.xxh3_64_intdigest(
                line[start:end].lower().encode()
            ) - (1 << 63)
            patterns = _extract_context_patterns(line, start, end)
            mentions.append(
                Mention(kind, offset + start, offset + end, identifier_hash, patterns)
            )
    return mentions


def _find_seeds(line: str) -> Iterator[tuple[str, int, int]]:
    if "@" in line:
        yield from (
            ("email", *match.span()) for match in _EMAIL.finditer(line) if match[1]
        )
    for kind, regex, is_valid in (
        ("ip", _IP_ADDRESS, _has_valid_octets),
        ("card", _CARD, _is_card_number),
        ("phone", _PHONE, _is_phone_number),
    ):
        yield from (
            (kind, *match.span())
            for match in regex.finditer(line)
            if is_valid(match[0])
        )


def _has_valid_octets(address: str) -> bool:
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(number: str) -> bool:
    digits = [int(digit) for digit in _DIGIT.findall(number)]
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(number: str) -> bool:
    return 10 <= len(_DIGIT.findall(number)) <= 15


def _find_other_identifiers(
    line: str, seeds: list[tuple[str, int, int]]
) -> Iterator[tuple[None, int, int]]:
    seed_mask = bytearray(len(line))
    for _, start, end in seeds:
        seed_mask[start:end] = b"\1" * (end - start)
    for match in _TOKEN.finditer(line):
        token = match[0].rstrip(".-/(")
        if token.isalpha():
            continue
        start = match.start()
        end = match.start() + len(token)
        is_identifier = (
            "@" in token[:-1] or len(_DIGIT.findall(token)) >= _MIN_IDENTIFIER_DIGITS
        )
        if is_identifier and seed_mask.find(1, start, end) < 0:
            yield None, start, end


def _extract_context_patterns(line: str, start: int, end: int) -> list[str]:
    """Return a span's context patterns: one to three words before, one each side, and two after."""
    before, after = (
        _CONTEXT_WORD.findall(_DIGIT.sub("0", context.lower()))
        for context in (
            line[max(0, start - _CONTEXT_CHARS) : start],
            line[end : end + _CONTEXT_CHARS],
        )
    )
    return [
        " ".join([*before[len(before) - n_before :], "_", *after[:n_after]])
        for n_before, n_after in ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
        if n_before <= len(before) and n_after <= len(after)
    ]
