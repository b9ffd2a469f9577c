"""Shared DuckDB SQL fragments for the reference queries that define expected results."""

from __future__ import annotations

from chargegap.functions.text import MISSING_MARKERS
from chargegap.schemas import STATION_COLUMNS

TOTAL_PORTS = "(ev_level2_evse_num + ev_dc_fast_num)"
PORT_SUMS = f"""
    coalesce(sum(ev_level2_evse_num), 0)::BIGINT AS level2_ports,
    coalesce(sum(ev_dc_fast_num), 0)::BIGINT AS dcfc_ports,
    coalesce(sum({TOTAL_PORTS}), 0)::BIGINT AS ports_total"""
DCFC_SHARE = "if(ports_total > 0, dcfc_ports / ports_total, 0e0)"
ROUNDED_DCFC_SHARE = f"round_even({DCFC_SHARE} * 10000, 0) / 10000"
BUSY_SCORE = "1.5e0 * ev_dc_fast_num + 0.25e0 * ev_level2_evse_num"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def with_ctes(query: str, **tables: str) -> str:
    """Wrap ``query`` in a WITH statement that defines each of ``tables`` as a materialized CTE."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED ({body})" for name, body in tables.items()
    )
    return f"WITH {ctes}\nSELECT * FROM ({query})"


def first(n: int, query: str, order_by: str) -> str:
    """Build SQL that ranks the rows of ``query`` and keeps the first ``n``."""
    return (
        f"SELECT (row_number() OVER (ORDER BY {order_by}))::INT AS rank, * FROM ({query}) "
        f"QUALIFY rank <= {n}"
    )


def figures(**tables: str) -> str:
    """Build SQL for the row count and the Level 2 and DCFC port totals of each named query."""
    return "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS output_name, count(*) AS row_count,
            coalesce(sum(COLUMNS('level2')), 0)::BIGINT AS level2_ports,
            coalesce(sum(COLUMNS('dcfc_ports|dc_fast')), 0)::BIGINT AS dcfc_ports
        FROM ({query})""" for name, query in tables.items()
    )


def null_if_missing(text: str) -> str:
    """Build SQL that converts empty strings and missing-value markers to null."""
    return f"CASE WHEN {text} NOT IN {MISSING_MARKERS} THEN {text} END"


def strip_whitespace(text: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def key(text: str) -> str:
    """Build SQL that trims and lowercases ``text`` to form a normalized key."""
    return f"lower({strip_whitespace(text)})"


def parse_number(text: str) -> str:
    """Build SQL that casts ``text`` to a double, or null if it is not a finite decimal."""
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"""


def count(text: str) -> str:
    """Build SQL that parses ``text`` and truncates it to an integer, defaulting to 0."""
    return f"coalesce(TRY_CAST(trunc({parse_number(text)}) AS BIGINT), 0)"


def title_case(text: str) -> str:
    """Build SQL that trims and title-cases ``text``, returning null if it is blank."""
    tokens = rf"regexp_extract_all({strip_whitespace(text)}, '[\p{{Lu}}\p{{Ll}}]+|[^\p{{Lu}}\p{{Ll}}]+')"
    capitalized = (
        f"list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:]))"
    )
    return f"nullif(array_to_string({capitalized}, ''), '')"


def has_coordinates() -> str:
    """Build a SQL predicate that checks a raw record for a numeric latitude and longitude."""
    return f"({parse_number('latitude')} IS NOT NULL AND {parse_number('longitude')} IS NOT NULL)"


def select_clean_stations(raw_table: str) -> str:
    """Build SQL that cleans the station records in ``raw_table``."""
    exprs = {name: null_if_missing(name) for name in STATION_COLUMNS}
    exprs |= {name: parse_number(name) for name in ("latitude", "longitude")}
    exprs |= {name: count(name) for name in ("ev_dc_fast_num", "ev_level2_evse_num")}
    exprs["ev_connector_types"] = f"coalesce({exprs['ev_connector_types']}, '')"
    exprs["city"] = title_case(exprs["city"])
    exprs["county"] = title_case(
        f"regexp_replace({strip_whitespace(exprs['county'])}, '(?i) county$', '')"
    )
    replacements = ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())
    return f"""SELECT *, coalesce(county, city) AS region
        FROM (SELECT * REPLACE ({replacements}) FROM (FROM {raw_table} WHERE {has_coordinates()}))"""
