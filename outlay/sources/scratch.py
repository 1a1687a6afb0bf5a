"""Intermediate tables materialized to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from outlay.errors import ConfigurationError
from outlay.sources.files import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_run_folders_lock = Lock()
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise ConfigurationError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch folder, which is deleted on application exit."""
    return f"{_block_folder.get() or _run_folder(spark)}/{label}-{uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created in this context on exit, as streaming jobs require."""
    with SharedPath(spark, _run_folder(spark)).short_lived_child("block") as folder:
        token = _block_folder.set(str(folder))
        try:
            yield
        finally:
            _block_folder.reset(token)


def _run_folder(spark: SparkSession) -> str:
    root = shared_folder(spark)
    with _run_folders_lock:
        if root not in _run_folders:
            _run_folders[root] = str(
                SharedPath(spark, root).new_temporary_child("outlay")
            )
        return _run_folders[root]


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates lineage like a checkpoint and gives Spark accurate size statistics: a later join
    broadcasts the table only if it is small, and otherwise shuffles it and splits skewed partitions.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the row count observed during the write."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, F.count("*").alias("rows")), label
    )
    return materialized, observation.get["rows"]
