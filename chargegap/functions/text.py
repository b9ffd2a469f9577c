"""String normalisation: missing-value markers, whitespace, title case and join keys."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

# Strings that spreadsheets and CSV tools write for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_UNCASED = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_NORMALISED_NAME = r"\A[A-ZÀ-Ö][a-zà-ö]*+(?:[ .'-][A-Z][a-zà-ö]*+)*+\z"


@cache
def _marker_literals() -> list[Column]:
    return [lit(marker) for marker in MISSING_MARKERS]


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and exact matches of ``MISSING_MARKERS`` with null."""
    return when(text.isin(_marker_literals()), None).otherwise(text)


def strip(text: Column) -> Column:
    """Strip surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_extract(text, r"(?sU)\A\s*+(.*\S)?", 1)


def name_key(text: Column) -> Column:
    """Return a stripped, lowercase join key for matching names across sources."""
    return lower(strip(text))


def network_key(network: Column) -> Column:
    """Return the normalised key of a charging network name, or null if it is blank."""
    return nullif(name_key(network), lit(""))


def title_case(text: Column) -> Column:
    """Capitalise each letter not preceded by a cased letter: "o'neil 9th" becomes "O'Neil 9Th".

    ``initcap`` only splits on spaces, so one is temporarily inserted after each uncased character.
    """
    spaced = regexp_replace(text, f"({_UNCASED})", "$1 ")
    return regexp_replace(initcap(spaced), f"({_UNCASED}) ", "$1")


def normalise_city_name(name: Column) -> Column:
    """Strip and title-case the name. Most names are already normalised and take the fast path."""
    return when(name.rlike(_NORMALISED_NAME), name).otherwise(title_case(strip(name)))


def normalise_county_name(name: Column) -> Column:
    """Normalise like ``normalise_city_name`` and drop one trailing " county", ignoring case."""
    without_suffix = regexp_replace(strip(name), r"(?i) county\z", "")
    is_normalised = ~name.endswith(" County") & name.rlike(_NORMALISED_NAME)
    return when(is_normalised, name).otherwise(title_case(strip(without_suffix)))
