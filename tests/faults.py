"""Fault injection helpers that simulate job crashes and task failures."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql import DataFrame

from outlay.sources.output import Load


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_after_writing(table: str):
    """Simulate a crash immediately after the table's files are written."""
    original_append = Load.append

    def append_and_stop(load, name, *args, **kwargs):
        appended_df = original_append(load, name, *args, **kwargs)
        if name == table:
            raise Stopped(table)
        return appended_df

    with patch.object(Load, "append", append_and_stop):
        yield


@contextmanager
def stop_at_batch(number: int, published: bool):
    """Crash a stream just before or after it publishes a batch, so that Spark replays the batch."""
    original_publish = Load.publish

    def publish_or_stop(load):
        is_target_batch = any(
            v == number for k, v in load.notes.items() if k.startswith("last_batch")
        )
        if published or not is_target_batch:
            original_publish(load)
        if is_target_batch:
            raise Stopped(f"batch {number}")

    with patch.object(Load, "publish", publish_or_stop):
        yield


def with_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits all of its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost")

    return df.mapInArrow(fail_once, df.schema)
