"""Tests for the county-level planning operators, checked against reference calculations."""

import math

import pytest

from chargegap.operators import planning
from tests.builders import create_df
from tests.comparing import assert_same_rows, table_to_tuples

FLEET_SCHEMA = "county string, ev_count long, ports_total long"


def allocate_lots_greedily(fleets, lots, lot_size):
    def min_max_scale(values):
        low = min(values.values())
        high = max(values.values())
        return {
            name: (x - low) / (high - low) if high > low else 0
            for name, x in values.items()
        }

    ev_counts = {county: ev_count for county, ev_count, _ in fleets}
    ports = {county: total for county, _, total in fleets}
    for lot_number in range(1, lots + 1):
        coverage = min_max_scale(
            {county: ports[county] / ev_counts[county] * 1000 for county in ev_counts}
        )
        scores = {
            name: 0.6 * (1 - coverage[name]) + 0.4 * x
            for name, x in min_max_scale(ev_counts).items()
        }
        top_county = max(sorted(scores), key=scores.get)
        ports[top_county] += lot_size
        yield lot_number, top_county, scores[top_county], lot_size, ports[top_county]


def test_allocation_breaks_ties_by_county_name(spark):
    fleets = create_df(spark, FLEET_SCHEMA, [("b", 10, 0), ("Z", 10, 0)])
    allocation = planning.allocate_budget(fleets, lots=3, lot_size=5)
    assert table_to_tuples(allocation.select("county", "ports_after")) == [
        ("Z", 5),
        ("b", 5),
        ("Z", 10),
    ]


def test_shortfall_is_exact_for_large_totals(spark):
    ports = 10**15 + 1
    fleets = create_df(spark, FLEET_SCHEMA, [("a", 10**9, ports), ("b", 2 * 10**9, 0)])
    shortfall = planning.compute_port_shortfall(fleets).select(
        "target_ports", "missing_ports"
    )
    assert_same_rows(shortfall, [(-(-ports // 3), 0), (-(-2 * ports // 3),) * 2])


def test_fit_recovers_power_law_and_predicts_for_counties_without_ports(spark):
    fleets = create_df(
        spark, FLEET_SCHEMA, [("a", 100, 10), ("b", 10_000, 100), ("c", 400, 0)]
    )
    fit = planning.expected_ports(fleets).select(
        "slope", "expected_ports", "supply_ratio"
    )
    assert_same_rows(fit, [(0.5, 10.0, 1.0), (0.5, 100.0, 1.0), (0.5, 20.0, 0.0)])


def test_fit_is_null_when_counties_with_ports_have_same_ev_count(spark):
    fleets = create_df(
        spark, FLEET_SCHEMA, [("a", 100, 10), ("b", 100, 30), ("c", 400, 0)]
    )
    fit = planning.expected_ports(fleets).select(
        "slope", "expected_ports", "supply_ratio"
    )
    assert table_to_tuples(fit) == [(None, None, None)] * 3
