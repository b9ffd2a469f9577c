"""Score documents with a subword lattice model and a word-level unigram baseline.

Subword pieces and their scores come from an existing vocabulary, which is not modified. Training
counts the words in a corpus and interpolates each piece's probability with its expected frequency
in those words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from chargegap.llm.batches import slice_batches
from chargegap.llm.frames import (
    filter_most_frequent,
    select_typed_columns,
    checkpoint_phase,
)
from chargegap.llm.lattice import END_MARKER, Lattice, Vocabulary
from chargegap.llm.words import split_words
from chargegap.schemas import LONG, TEXT

_SMOOTHING = 0.5
_BATCH_TEXT_BYTES = 8 << 20
_MAX_COMMON_WORD_BYTES = 64


@dataclass(frozen=True)
class CorpusModel:
    """A corpus-adapted vocabulary and a table of counts for every training token."""

    vocabulary: Vocabulary
    word_counts: DataFrame
    common_words: pa.Table
    documents: int
    tokens: int
    distinct_tokens: int


def train_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    corpus_share: float = 0.5,
    max_common_words: int = 500_000,
) -> CorpusModel:
    """Count the tokens in each row's full ``text`` and adapt the vocabulary's scores to them.

    Text is split on ASCII whitespace with A-Z lowercased, and each row adds one end token. A
    piece's new probability is a weighted average of its expected frequency from the
    forward-backward algorithm (with weight ``corpus_share``) and its existing probability. A share
    of 0 uses only the existing scores. Null texts are treated as empty, duplicate rows are counted
    each time, and empty input leaves the scores unchanged.

    Up to ``max_common_words`` counts are shipped to the tasks so that frequent words do not become
    skewed join keys. The remaining counts are joined. This limit does not affect results.
    """
    if not 0 <= corpus_share < 1:
        raise ValueError("the corpus share must be at least 0 and below 1")
    counts = select_typed_columns(docs, text=TEXT).mapInArrow(
        _count_words, "word binary, count long"
    )
    counts = checkpoint_phase(
        counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    n_documents, n_tokens, n_distinct_tokens = counts.agg(
        zeroifnull(F.sum(when(col("word") == lit(END_MARKER), col("count")))),
        zeroifnull(F.sum("count")),
        count("*"),
    ).first()
    short_words = counts.filter(length("word") <= _MAX_COMMON_WORD_BYTES)
    common_words = filter_most_frequent(
        short_words, "count", max_common_words
    ).toArrow()
    if n_tokens and corpus_share:
        vocabulary = _adapt_vocabulary(vocabulary, counts, corpus_share)
    return CorpusModel(
        vocabulary, counts, common_words, n_documents, n_tokens, n_distinct_tokens
    )


def score_documents(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training) and two log10 scores per row.

    ``score`` is the probability of the full text, summed over all its subword segmentations. Pieces
    never cross word boundaries, so it is the product of the per-word likelihoods. ``base_score``
    assigns a token with count c the probability (c + 0.5) / (tokens + 0.5 * (distinct tokens + 1)).

    A null or empty text is scored as the end token alone. Rows with null or duplicate ids are
    scored independently. Other columns are ignored, and empty input returns no rows.
    """
    scored = select_typed_columns(docs, doc_id=LONG, text=TEXT).mapInArrow(
        partial(_scored, model.vocabulary, model.common_words, model.documents),
        "doc_id long, n_tokens long, known long, lift double, score double, rare array<binary>",
    )
    scored = checkpoint_phase(
        scored.withColumn("row", monotonically_increasing_id()), "scores"
    )
    rare_word_stats = (
        scored.select("row", explode("rare").alias("word"))
        .join(model.word_counts.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(1 + col("count") / _SMOOTHING)).alias("rare_lift"),
        )
    )
    unseen_log_prob = math.log10(
        _SMOOTHING / (model.tokens + _SMOOTHING * (model.distinct_tokens + 1))
    )
    base_score = (
        col("n_tokens") * unseen_log_prob + col("lift") + zeroifnull("rare_lift")
    )
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("known") + zeroifnull("rare_known")).alias("n_known"),
        base_score.alias("base_score"),
        "score",
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _BATCH_TEXT_BYTES):
        words, counts = pc.value_counts(split_words(batch["text"]).spelled()).flatten()
        yield pa.record_batch({"word": words, "count": counts})
        yield pa.record_batch({"word": [END_MARKER], "count": [len(batch)]})


def _adapt_vocabulary(
    vocabulary: Vocabulary, word_counts: DataFrame, corpus_share: float
) -> Vocabulary:
    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(vocabulary)
        counts = np.zeros(len(vocabulary.pieces))
        for batch in batches:
            counts += lattice.expected_counts(batch["word"], batch["count"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "used": counts[counts > 0]}
        )

    totals = word_counts.mapInArrow(compute_expected_counts, "piece long, used double")
    totals = totals.groupBy("piece").agg(F.sum("used").alias("used")).toArrow()
    piece_counts = np.bincount(totals["piece"], totals["used"], len(vocabulary.pieces))
    interpolated = (
        1 - corpus_share
    ) * vocabulary.probabilities + corpus_share * piece_counts / piece_counts.sum()
    return Vocabulary(vocabulary.pieces, interpolated)


def _scored(
    vocabulary: Vocabulary,
    common: pa.Table,
    ends: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each row's lattice score, partial baseline ``lift`` and ``rare`` words left to join.

    ``lift`` is the log10 probability gain of the common words and end token over unseen tokens.
    """
    lattice = Lattice(vocabulary)
    end_score = lattice.log10_likelihoods(pa.array([END_MARKER]))[0]
    common_counts = np.append(common["count"].to_numpy(), 0)
    for batch in slice_batches(batches, "text", _BATCH_TEXT_BYTES):
        words = split_words(batch["text"])
        encoded = words.spelled().dictionary_encode()
        distinct_words = encoded.dictionary
        token_ids = encoded.indices.to_numpy()
        counts = common_counts[
            pc.index_in(distinct_words, common["word"]).fill_null(-1).to_numpy()
        ]
        doc_lengths = np.diff(words.firsts)
        sum_by_doc = partial(
            np.bincount,
            np.repeat(np.arange(len(batch)), doc_lengths),
            minlength=len(batch),
        )
        rare_positions = np.flatnonzero(counts[token_ids] == 0)
        rare_offsets = np.searchsorted(rare_positions, words.firsts).astype(np.int32)
        lifts = np.log10(1 + counts / _SMOOTHING)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": doc_lengths + 1,
                "known": doc_lengths - np.diff(rare_offsets) + (ends > 0),
                "lift": sum_by_doc(lifts[token_ids])
                + math.log10(1 + ends / _SMOOTHING),
                "score": sum_by_doc(
                    lattice.log10_likelihoods(distinct_words)[token_ids]
                )
                + end_score,
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, distinct_words.take(token_ids[rare_positions])
                ),
            }
        )
