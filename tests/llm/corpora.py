"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

SYLLABLES = {
    "aa": "th he in er an re on at en nd ti es or ing".split(),
    "bb": "sch ein ung ber ge lich keit au pf tz ü ö".split(),
    "cc": "ción os as que ado ll rr ñ mente ja bo í".split(),
}
EDGE_CASE_TEXTS = [None, "", " \t\r\n\v\f", "x", "Ünï 😀   \x00 駅", "ha " * 40_000]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def with_edge_case_rows(
    texts: Sequence[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign IDs to texts and add edge-case texts, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, "another text under a used id"), (None, texts[2])]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with up to three partitions and the given extra columns."""
    return with_extra_columns(
        create_df(spark, "doc_id long, text string", rows), *extra_columns
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Coalesce to at most three partitions and add constant columns to test name collisions."""
    return df.coalesce(3).select("*", *(lit("extra").alias(name) for name in names))
