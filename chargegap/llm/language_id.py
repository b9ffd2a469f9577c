"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from sample text. A text is assigned the
language whose dictionary compresses it best, and is rejected if the margin over the runner-up is
too small.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    greatest,
    length,
    lit,
    substring,
)

from chargegap.llm.batches import text_chunk_ranges
from chargegap.llm.frames import (
    PositionalFrame,
    null_to_empty,
    select_typed_columns,
    uniform_draw,
)
from chargegap.operators.lookups import collect_small, create_local_dataframe
from chargegap.schemas import TEXT

UNDETERMINED = "und"
MIN_MARGIN = 0.02

_MAX_LANGUAGES = 2_000
# Lower levels greedily take the first match, which often costs more bytes than it saves.
_COMPRESSION_LEVEL = 6
# Beyond a few kilobytes a text acts as its own dictionary, which would reduce the margins.
_CHUNK_BYTES = 2_048
_NEUTRAL_BYTES = (string.punctuation + string.digits).encode()


def train_dictionaries(
    docs: DataFrame, excerpts_per_language: int = 256, excerpt_chars: int = 512
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` from a bounded sample of its distinct ``text`` values.

    Texts are sampled by hash to give about ``excerpts_per_language`` excerpts, each of at most
    ``excerpt_chars`` characters from the middle of a text. Rows with a null language or no letters
    are ignored, and duplicate texts count once. Empty input returns no dictionaries.
    """
    labelled_df = (
        select_typed_columns(docs, lang=TEXT, text=TEXT)
        .filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .withColumn("draw", uniform_draw("text"))
    )
    counts_df = labelled_df.groupBy("lang").agg(
        approx_count_distinct("draw").alias("texts")
    )
    language_counts = collect_small(counts_df, "languages", _MAX_LANGUAGES)
    local_counts_df = create_local_dataframe(
        docs.sparkSession, language_counts, counts_df.schema
    )
    excerpt_start = greatest(lit(1), ((length("text") - excerpt_chars) / 2).cast("int"))
    sample = (
        labelled_df.join(broadcast(local_counts_df), "lang")
        .withColumn("place", col("draw") * col("texts"))
        .filter(col("place") < excerpts_per_language)
        .select(
            "place",
            "lang",
            substring("text", excerpt_start, excerpt_chars).alias("excerpt"),
        )
        .distinct()
        .orderBy("place", "lang", "excerpt")
        .limit(2 * excerpts_per_language * len(language_counts))
        .toArrow()
    )
    excerpts = defaultdict(list)
    for language, excerpt in zip(
        sample["lang"].to_pylist(), _normalise_texts(sample["excerpt"])
    ):
        excerpts[language].append(excerpt)
    return {language: b" ".join(excerpts[language]) for language in sorted(excerpts)}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to each row, based only on its full ``text``.

    The score, from 0 to 1, is the best dictionary's relative reduction in compressed size over the
    runner-up. A single dictionary is compared against compression without one. Rows scoring below
    ``min_margin`` are rejected but keep their prediction, and ties go to the first language by
    name. Text that is null, empty or has no letters is labelled ``und``, scores 0 and is rejected,
    as is all text when ``dictionaries`` is empty. Duplicate rows are preserved, and existing
    columns with the output names are overwritten.
    """
    positional = PositionalFrame(docs, "text")
    scored_df = positional.frame.withColumn(
        "verdict", _predict_language(positional["text"], dictionaries, min_margin)
    )
    output_names = ("lang_pred", "score", "rejected")
    return positional.restore(
        scored_df, **{name: scored_df.verdict[name] for name in output_names}
    )


def drop_rejected(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the input rows, unchanged, that ``identify_language`` does not reject."""
    positional = PositionalFrame(docs, "text")
    prediction = _predict_language(positional["text"], dictionaries, min_margin)
    return positional.restore(positional.frame.filter(~prediction["rejected"]))


def _predict_language(
    text: Column, dictionaries: Mapping[str, bytes], min_margin: float
) -> Column:
    languages = sorted(dictionaries)
    contents = [dictionaries[language] for language in languages]
    result_type = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
    )

    def classify(
        normalised: bytes, compressors: list[zstandard.ZstdCompressor]
    ) -> tuple:
        chunks = [
            normalised[i : i + _CHUNK_BYTES]
            for i in range(0, len(normalised), _CHUNK_BYTES)
        ]
        sizes = [
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in compressors
        ]
        best_idx = min(range(len(languages)), key=sizes.__getitem__)
        margin = max(0.0, 1 - sizes.pop(best_idx) / min(sizes))
        return languages[best_idx], margin, margin < min_margin

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def compress_and_compare(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            _build_compressor(content)
            for content in contents + [b""] * (len(contents) == 1)
        ]
        for texts in batches:
            predictions = []
            for start, end in text_chunk_ranges(texts):
                chunk = texts[start:end]
                letter_mask = pc.match_substring_regex(chunk, r"\pL").to_pylist()
                predictions += [
                    (
                        classify(normalised, compressors)
                        if has_letter and languages
                        else (UNDETERMINED, 0, True)
                    )
                    for normalised, has_letter in zip(
                        _normalise_texts(chunk), letter_mask
                    )
                ]
            yield pa.array(predictions, result_type)

    return compress_and_compare(null_to_empty(text))


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=parameters)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Lower-case the texts and strip ASCII digits and punctuation, which are language-neutral."""
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [text.translate(None, _NEUTRAL_BYTES) for text in lowered]
