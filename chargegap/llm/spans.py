"""Column expressions for text spans: structs of ``kind``, ``start`` and ``end``.

Offsets are zero-based and measured in code points; the end is exclusive.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    ceil,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

_CHUNK_CHARS = 256


def find_matches(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return spans of the leftmost non-overlapping matches, optionally filtered by ``predicate``.

    The pattern must not match the empty string. Spark does not report match offsets, so they are
    computed as a cumulative sum of the lengths of the matches and the gaps between them.
    """

    def build_span(match: Column, end: Column) -> Column:
        span = struct(lit(kind), end - length(match), end)
        return when(predicate(match), span) if predicate else span

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = array_compact(
            zip_with(matches, _prefix_scan(lengths, operator.add), build_span)
        )
        return when(size(matches) > 0, spans.cast(SPANS_SCHEMA)).otherwise(
            array().cast(SPANS_SCHEMA)
        )

    return _evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by the position of their kind in ``kinds``."""

    def with_sort_key(span: Column) -> Column:
        kind_rank = array_position(lit(list(kinds)), span["kind"])
        return struct(span["start"], kind_rank.alias("place"), span.alias("span"))

    return sort_array(transform(spans, with_sort_key))["span"]


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans of the given kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def redact(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each run of overlapping spans with one placeholder; spans must be sorted by start."""

    def replace_spans(context: Column) -> Column:
        chunks = context["chunks"]
        max_ends = context["reach"]

        def build_segment(span: Column, index: Column) -> Column:
            previous_end = coalesce(get(max_ends, index - 1), lit(0))
            gap = _substring_from_chunks(chunks, previous_end, span["start"])
            return when(span["start"] >= previous_end, concat(gap, lit(placeholder)))

        tail = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(spans, build_segment), ""), tail)

    context = struct(
        regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0).alias("chunks"),
        _prefix_scan(spans["end"], greatest).alias("reach"),
    )
    return when(size(spans) > 0, _evaluate_once(context, replace_spans)).otherwise(text)


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from fixed-size chunks; ``substr`` would rescan the text per span."""
    first, last = ((offset / _CHUNK_CHARS).cast("int") for offset in (start, end))
    joined_chunks = array_join(F.slice(chunks, first + 1, last - first + 1), "")
    return substr(joined_chunks, start % _CHUNK_CHARS + 1, end - start)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sums or maxima of a non-empty array of non-negative numbers.

    Appending copies the array, so a naive scan is quadratic; this one uses blocks of size sqrt(n).
    """

    def scan(block: Column) -> Column:
        def accumulate(acc: Column, x: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), x)))

        return aggregate(block, array(lit(0)).cast("array<int>"), accumulate)

    def scan_blocks(values: Column) -> Column:
        width = ceil(sqrt(size(values))).cast("int")
        starts = sequence(lit(1), size(values), width)
        return transform(
            starts, lambda pos: F.slice(scan(F.slice(values, pos, width)), 2, width)
        )

    def propagate_carries(blocks: Column) -> Column:
        def apply_carry(block: Column, carry: Column) -> Column:
            return transform(block, lambda x: combine(carry, x))

        carries = scan(transform(blocks, lambda block: element_at(block, -1)))
        return flatten(zip_with(blocks, F.slice(carries, 1, size(blocks)), apply_carry))

    return _evaluate_once(_evaluate_once(numbers, scan_blocks), propagate_carries)
