"""Detect and redact credentials using built-in Spark functions only.

Three regex rules match well-known formats. Any other long token is flagged if it is significantly
more likely under a Markov chain of random strings than under one of ordinary identifiers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, greatest, length, lit, regexp_extract

from chargegap.llm import spans
from chargegap.llm.frames import PositionalFrame, null_to_empty
from chargegap.llm.randomness import RandomnessModel

RULE_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

# Patterns for assignments to credential-like names, cloud access key ids and long hex strings.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 12
_ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
_HEXADECIMAL = "[0-9a-f]{16,}"


@dataclass(frozen=True)
class RandomnessThresholds:
    """Minimum length and log-likelihood ratio required to classify a token as random."""

    min_chars: int = 16
    min_bits: float = 12.0
    min_bits_per_char: float = 0.4


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    thresholds: RandomnessThresholds = RandomnessThresholds(),
) -> DataFrame:
    """Add a ``secrets`` column of the spans found in the full ``text``, sorted by start and kind.

    Each kind (``assign``, ``access``, ``hex`` and the model's ``random``) yields its leftmost
    non-overlapping matches; spans of different kinds may overlap. Null and empty texts have no
    spans. Duplicate rows are preserved, and an existing ``secrets`` column is replaced.
    """
    rows = PositionalFrame(docs, "text")
    return rows.restore(
        rows.frame,
        secrets=_find_secret_spans(null_to_empty(rows["text"]), model, thresholds),
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    thresholds: RandomnessThresholds = RandomnessThresholds(),
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace ``scan_secrets`` matches with a placeholder, preserving all rows and null texts."""
    rows = PositionalFrame(docs, "text")
    scanned = rows.frame.withColumn(
        "secrets", _find_secret_spans(null_to_empty(rows["text"]), model, thresholds)
    )
    return rows.restore(
        scanned, text=spans.redact(rows["text"], scanned.secrets, placeholder)
    )


def _find_secret_spans(
    text: Column, model: RandomnessModel, thresholds: RandomnessThresholds
) -> Column:
    def has_long_value(assignment: Column) -> Column:
        return length(regexp_extract(assignment, _ASSIGNMENT, 2)) >= _MIN_ASSIGNED_CHARS

    def is_random(token: Column) -> Column:
        min_score = greatest(
            lit(thresholds.min_bits), length(token) * thresholds.min_bits_per_char
        )
        return model.bits(token) >= min_score

    char_class = "[A-Za-z0-9+/_-]"
    token_pattern = f"(?<!{char_class}){char_class}{{{thresholds.min_chars},}}"
    secret_spans = concat(
        spans.find_matches(text, "assign", _ASSIGNMENT, has_long_value),
        spans.find_matches(text, "access", _ACCESS_KEY),
        spans.find_matches(text, "hex", _HEXADECIMAL),
        spans.find_matches(text, MODEL_KIND, token_pattern, is_random),
    )
    return spans.sort_spans(secret_spans, (*RULE_KINDS, MODEL_KIND))
