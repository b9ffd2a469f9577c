"""Classify strings as random or ordinary identifiers using two character-level Markov chains.

Counting and scoring use built-in Spark functions only.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    left,
    lit,
    lower,
    pmod,
    position,
    regexp_extract_all,
    reverse,
    right,
    sha2,
    split,
    substr,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from chargegap.llm.frames import select_typed_columns, uniform_draw
from chargegap.schemas import BOOLEAN, TEXT

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
# State 0 represents the start of a string and any character outside the alphabet.
_STATES = len(_ALPHABET) + 1
_CLASS_OF_STATE = np.repeat(np.arange(5), [1, *map(len, _CHARACTER_CLASSES)])
# Weight of the character-class backoff, which keeps unseen words from scoring as random.
_BACKOFF = 0.5
_CHUNK_STEPS = 1_024


@dataclass(frozen=True)
class RandomnessModel:
    """Row-major table of log2(P(random) / P(ordinary)) for each character transition."""

    step_bits: tuple[float, ...]

    def bits(self, value: Column) -> Column:
        """Return a string's log-likelihood ratio in bits; positive means more likely random."""
        scores_csv = ",".join(f"{bits:.2f}" for bits in self.step_bits)
        scores = split(lit(scores_csv), ",").cast("array<double>")

        def add_chunk_score(total: Column, chunk: Column) -> Column:
            return aggregate(
                _steps(chunk), total, lambda acc, index: acc + scores[index]
            )

        return aggregate(_split_overlapping_chunks(value), lit(0.0), add_chunk_score)


def train_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains to the strings in ``value``, labelled by ``is_random``.

    Rows containing a null are dropped, and duplicate rows are all counted. A label with no samples
    gets a uniform chain. Only the two transition count tables are collected to the driver.
    """
    transitions = (
        select_typed_columns(samples, value=TEXT, is_random=BOOLEAN)
        .dropna()
        .withColumn("stretch", explode(_split_overlapping_chunks(col("value"))))
        .withColumn("step", explode(_steps(col("stretch"))))
    )
    counts = np.zeros((2, _STATES**2))
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[int(is_random), transition] = count
    ordinary, random = (
        _estimate_transition_matrix(table.reshape(_STATES, _STATES)) for table in counts
    )
    log_ratios = np.log2(random / ordinary)
    # Separator lines and padding repeat one character, so self-transitions never score as random.
    np.fill_diagonal(log_ratios, np.minimum(log_ratios.diagonal(), 0))
    return RandomnessModel(tuple(log_ratios.ravel().tolist()))


def generate_labelled_samples(
    docs: DataFrame,
    max_documents: int = 500,
    excerpt_chars: int = 1_000,
    num_keys: int = 2_000,
) -> DataFrame:
    """Generate synthetic samples for ``train_model`` when no hand-labelled data is available.

    Ordinary identifiers are built in common naming styles from the words of a bounded sample: the
    first ``excerpt_chars`` characters of at most ``max_documents`` texts, chosen by hash. Random
    strings are ``num_keys`` digests, each encoded in the alphabets commonly used for credentials.
    """
    sample = (
        select_typed_columns(docs, doc_id=TEXT, text=TEXT)
        .filter("text != ''")
        .select(uniform_draw("doc_id", "text"), left("text", lit(excerpt_chars)))
        .toDF("draw", "excerpt")
        # Pre-filter, or every task would send its own top N rows to the task applying the limit.
        .filter(col("draw") * docs.count() < 2 * max_documents)
        .orderBy("draw", "excerpt")
        .limit(max_documents)
    )
    ngrams = regexp_extract_all(lower("excerpt"), lit(r"\b[a-z]+( [a-z]+){0,2}\b"), 0)
    phrases = sample.select(explode(ngrams).alias("phrase"))
    ordinary = phrases.select(
        _build_identifier(phrases.phrase).alias("value"), lit(False)
    )
    random = docs.sparkSession.range(num_keys).select(
        explode(_keys(col("id"))), lit(True)
    )
    return ordinary.union(random).toDF("value", "is_random")


def _build_identifier(phrase: Column) -> Column:
    phrase_hash = pmod(xxhash64(phrase), lit(1 << 30)).cast("int")
    pascal_case = translate(initcap(phrase), " ", "")
    snake_case = translate(phrase, " ", "_")
    styles = [
        pascal_case,
        snake_case,
        upper(snake_case),
        translate(phrase, " ", "-"),
        translate(phrase, " ", "/"),
        concat(left(phrase, lit(1)), substr(pascal_case, lit(2))),
        concat(pascal_case, (phrase_hash % 100).cast("string")),
        concat_ws("_", snake_case, (phrase_hash % 3_000).cast("string")),
    ]
    return get(array(*styles), phrase_hash % len(styles))


def _keys(seed: Column) -> Column:
    hex_digest = sha2(seed.cast("string"), 256)
    base64 = left(F.base64(unhex(hex_digest)), lit(40))
    base62 = translate(base64, "+/", "")
    return array(
        base64,
        translate(reverse(base64), "+/", "-_"),
        upper(left(base62, lit(16))),
        lower(right(base62, lit(16))),
        left(hex_digest, lit(16)),
        upper(right(hex_digest, lit(8))),
    )


def _split_overlapping_chunks(value: Column) -> Column:
    """Prepend a start marker and chunk with a one-character overlap, to keep arrays small."""
    chunk_pattern = f"(?s)(?=(.{{2,{_CHUNK_STEPS + 1}}})).{{1,{_CHUNK_STEPS}}}"
    return regexp_extract_all(concat(lit(" "), value), lit(chunk_pattern))


def _steps(chunk: Column) -> Column:
    """Return the state transition index of each pair of adjacent characters."""

    def transition_index(pair: Column) -> Column:
        return _state_index(left(pair, lit(1))) * _STATES + _state_index(
            right(pair, lit(1))
        )

    return transform(regexp_extract_all(chunk, lit("(?s)(?=(..)).")), transition_index)


def _state_index(character: Column) -> Column:
    return position(character, lit(_ALPHABET))


def _estimate_transition_matrix(counts: np.ndarray) -> np.ndarray:
    """Interpolate observed transition probabilities with those between character classes."""
    counts = counts + 0.01
    same_class = (_CLASS_OF_STATE[:, None] == _CLASS_OF_STATE).astype(float)
    class_probs = same_class @ counts @ same_class / same_class.sum(axis=0)
    class_probs /= class_probs.sum(axis=1, keepdims=True)
    observed_probs = counts + _STATES * class_probs
    observed_probs /= observed_probs.sum(axis=1, keepdims=True)
    return (1 - _BACKOFF) * observed_probs + _BACKOFF * class_probs
