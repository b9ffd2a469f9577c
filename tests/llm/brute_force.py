"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def tokenize(text: str | None, pattern: str = r"[^ \t-\r]+") -> list[str]:
    """Lowercase ASCII letters and return all matches of the pattern."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def find_connected_components(ids: Sequence[int | None], is_linked) -> list[tuple]:
    """Return each row's ID, minimum ID in its component and degree by comparing all pairs."""
    nodes = range(len(ids))
    neighbours = [[b for b in nodes if a != b and is_linked(a, b)] for a in nodes]
    component_ids = {}
    for start in (node for node in nodes if node not in component_ids):
        visited, stack = {start}, [start]
        while stack:
            unvisited = set(neighbours[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        component_id = min(
            (ids[node] for node in visited if ids[node] is not None), default=None
        )
        component_ids |= dict.fromkeys(visited, component_id)
    return [(ids[node], component_ids[node], len(neighbours[node])) for node in nodes]


def rule_spans(text):
    rules = (
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in (*rules, ("hex", "[0-9a-f]+", 0, 16))
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def seed_spans(text):
    def digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        doubled = [
            digit * (1 + n % 2) for n, digit in enumerate(reversed(digits(value)))
        ]
        return sum(digit - 9 * (digit > 9) for digit in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 14 <= len(digits(v)) <= 19 and passes_luhn(v),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_repeated_spans(rows, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            duplicate_mask[start : start + window_size] |= (
                data[start : start + window_size] in seen
            )
            seen.add(data[start : start + window_size])
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        removed_spans = [
            {"start": a, "end": b} for a, b in zip(boundaries[::2], boundaries[1::2])
        ]
        deduped_bytes = np.frombuffer(data, "u1")[~duplicate_mask].tobytes()
        results[doc_id, text] = (doc_id, len(data), removed_spans, deduped_bytes)
    return [results[row] for row in rows]


def find_benchmark_matches(text, items):
    words = tokenize(text, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text, WORD_PATTERN)
        n = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in ngrams:
                matched_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


def get_shingles(text):
    words = tokenize(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}
