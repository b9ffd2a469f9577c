"""Scratch space on shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from chargegap.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folders = filesystem.FolderTracker()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session without one falls back on a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="chargegap-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def allocate_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder and register it for cleanup."""
    location = filesystem.child(get_shared_folder(spark), f"{label}-{uuid.uuid4().hex}")
    _folders.claim(spark, location)
    return location


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def store(frame: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back.

    Unlike a checkpoint, a table has accurate size statistics. Spark uses them to choose join
    strategies, and size estimates don't compound across iterations. Materializing an aggregate also
    lets Spark split a skewed key when joining it back, which it can't do directly after aggregating.
    """
    spark = frame.sparkSession
    location = allocate_folder(spark, label)
    frame.write.parquet(location)
    return spark.read.schema(frame.schema).parquet(location)


def store_and_count(frame: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize the DataFrame with ``store`` and count its rows in the same pass."""
    observation = Observation()
    return (
        store(frame.observe(observation, count("*").alias("rows")), label),
        observation.get["rows"],
    )


def release(spark: SparkSession) -> None:
    """Delete this process's scratch folders; call only once no result depends on them."""
    _folders.remove_all(spark)
