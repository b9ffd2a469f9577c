"""Write a job's output tables, collect write metrics and track progress."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from chargegap.functions.metrics import sum_ports, sum_port_subtotals
from chargegap.operators.cleaning import DCFC_LABEL, LEVEL2_LABEL
from chargegap.operators.lookups import create_local_dataframe
from chargegap.schemas import LEVEL2, LONG, TEXT, table
from chargegap.sources import filesystem, tables

log = logging.getLogger(__name__)

FIGURES = table(output_name=TEXT, row_count=LONG, level2_ports=LONG, dcfc_ports=LONG)

# Tables read by downstream jobs are Parquet; reports for people and dashboards are CSV.
_PARQUET_OUTPUTS = frozenset(
    {"parsed_pages", "unreadable_pages", "stations_clean", "ports_table"}
)
_CONCURRENT_WRITES = 8

Result = TypeVar("Result")


@dataclass(frozen=True)
class WriteResult:
    """A stored table and the metrics observed while writing it."""

    location: str
    table: DataFrame
    figures: dict[str, int]

    @property
    def row_count(self) -> int:
        """The number of rows written."""
        return self.figures["row_count"]


def output_location(folder: str, name: str) -> str:
    """Return the path of the output ``name`` in a job's output folder."""
    return filesystem.child(
        folder, f"{name}.{'parquet' if name in _PARQUET_OUTPUTS else 'csv'}"
    )


def write(frame: DataFrame, location: str) -> WriteResult:
    """Overwrite the table at ``location``, counting its rows and ports in the same pass."""
    observation = Observation()
    observed_df = frame.observe(
        observation, count("*").alias("row_count"), *_port_metrics(frame)
    )
    result = WriteResult(
        location, tables.write_table(observed_df, location), observation.get
    )
    log.info("wrote %d rows to %s", result.row_count, location)
    return result


def publish(frames: Mapping[str, DataFrame], folder: str) -> dict[str, WriteResult]:
    """Overwrite the named outputs in a folder concurrently."""
    spark = next(iter(frames.values())).sparkSession
    writes = {
        name: partial(write, frame, output_location(folder, name))
        for name, frame in frames.items()
    }
    return run_concurrently(spark, writes)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


def summarize_outputs(
    spark: SparkSession, outputs: Mapping[str, WriteResult]
) -> DataFrame:
    """Return one row per output table with its row, Level 2 port and DCFC port counts."""
    rows = [
        (name, *[result.figures[metric] for metric in FIGURES.names[1:]])
        for name, result in outputs.items()
    ]
    return create_local_dataframe(spark, rows, FIGURES)


class ProgressTracker:
    """Persists a resumable job's state in its output folder, as one small JSON file per step."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self._folder = filesystem.child(output, "_progress")

    def read(self, step: str) -> dict:
        """Return the step's state, or an empty dict if its file is missing or partially written."""
        text = filesystem.read_text(self._spark, self._file(step))
        try:
            return json.loads(text or "{}")
        except json.JSONDecodeError:
            return {}

    def note(self, step: str, **state: object) -> None:
        """Overwrite the step's saved state."""
        filesystem.write_text(self._spark, self._file(step), json.dumps(state))

    def _file(self, step: str) -> str:
        return filesystem.child(self._folder, f"{step}.json")


def _port_metrics(frame: DataFrame) -> list[Column]:
    dtypes = dict(frame.dtypes)
    if "level" in dtypes:
        return [
            count_if(col("level") == LEVEL2_LABEL).alias("level2_ports"),
            count_if(col("level") == DCFC_LABEL).alias("dcfc_ports"),
        ]
    if "level2_ports" in dtypes and "dcfc_ports" in dtypes:
        return sum_port_subtotals()
    return sum_ports() if dtypes.get(LEVEL2) == "bigint" else []
