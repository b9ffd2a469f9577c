"""Published metrics: DCFC share, coverage, siting score and busy score."""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from chargegap.functions.numbers import ratio_or_zero
from chargegap.schemas import DCFC, LEVEL2

Values = TypeVar("Values", Column, np.ndarray)


@dataclass(frozen=True)
class SitingWeights:
    """Weights of the coverage gap and EV demand in a county's siting score."""

    gap_weight: float = 0.6
    demand_weight: float = 0.4

    def score(self, coverage_gap: Values, demand_level: Values) -> Values:
        """Return the weighted sum of the two inputs, each already scaled to [0, 1]."""
        return self.gap_weight * coverage_gap + self.demand_weight * demand_level


@dataclass(frozen=True)
class BusyWeights:
    """Per-port weights for the busy score, a proxy for queueing where no usage data exists."""

    dcfc_weight: float = 1.5
    level2_weight: float = 0.25

    def score(self, level2_ports: Column, dcfc_ports: Column) -> Column:
        """Compute the busy score of a station or site from its port counts."""
        return (
            float(self.dcfc_weight) * dcfc_ports
            + float(self.level2_weight) * level2_ports
        )


def station_ports() -> Column:
    """Return the total Level 2 and DCFC port count of a cleaned station record."""
    return col(LEVEL2) + col(DCFC)


def sum_ports(level2: Column | str = LEVEL2, dcfc: Column | str = DCFC) -> list[Column]:
    """Return the ``level2_ports``, ``dcfc_ports`` and ``ports_total`` sums; 0 for empty input."""
    zero = lit(0)
    level2_ports = coalesce(F.sum(level2), zero)
    dcfc_ports = coalesce(F.sum(dcfc), zero)
    return [
        level2_ports.alias("level2_ports"),
        dcfc_ports.alias("dcfc_ports"),
        (level2_ports + dcfc_ports).alias("ports_total"),
    ]


def sum_port_subtotals() -> list[Column]:
    """Return the ``sum_ports`` aggregates for pre-aggregated rows."""
    return sum_ports("level2_ports", "dcfc_ports")


def dcfc_share() -> Column:
    """Return the unrounded share of DCFC ports in a row of port totals."""
    return ratio_or_zero(col("dcfc_ports"), col("ports_total"))


def ports_per_1000_evs() -> Column:
    """Compute coverage from ``ports_total`` and ``ev_count``; 0 where no EVs are registered."""
    return ratio_or_zero(col("ports_total"), col("ev_count")) * 1000


def min_max_scale(value: Column, window: WindowSpec) -> Column:
    """Min-max scale the value to [0, 1] over the window; 0 if all values are equal."""
    min_value = F.min(value).over(window)
    return ratio_or_zero(value - min_value, F.max(value).over(window) - min_value)
