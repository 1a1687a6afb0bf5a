"""Helpers for running vectorized code in Spark tasks on size-limited batches of text."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from outlay.llm.arrays import slice_by_weight
from outlay.llm.columns import PassthroughColumns, document_id, document_text
from outlay.session import session_settings
from outlay.sources.files import SharedPath
from outlay.sources.scratch import materialize, shared_folder

SLICE_SIZE = 2 << 20

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    ship_library(docs.sparkSession)
    return docs.select(document_id().alias("doc_id"), document_text().alias("text"))


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to executors so they can import it without installing it."""
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # If the library was imported from an archive, Spark has already distributed it.
    if context in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    temp_dir = SharedPath(spark, shared_folder(spark)).new_temporary_child(
        package_dir.name
    )
    zip_path = temp_dir / f"{Path(str(temp_dir)).name}.zip"
    zip_path.create(buffer.getvalue())
    context.addPyFile(zip_path.uri())
    _contexts_with_library.add(context)


def materialize_and_release(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and clean up its shuffle files, which are not read again."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_settings(df.sparkSession, cleanup_conf):
        return materialize(df, label)


def release_memory() -> None:
    """Return unused Arrow memory to the OS so that reused workers do not stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``size`` bytes or list items of ``column``, without splitting rows."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for row_slice in slice_by_weight(
            length_fn(values).fill_null(0).to_numpy(), size
        ):
            yield batch[row_slice]
            release_memory()


def with_computed_columns(
    docs: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    columns_ddl: str,
) -> DataFrame:
    """Add the columns that ``compute`` returns for each slice of ``source``, without a shuffle.

    ``columns_ddl`` declares the new columns, which replace any input columns with the same names.
    """
    ship_library(docs.sparkSession)
    new_fields = StructType.fromDDL(columns_ddl)
    passthrough = PassthroughColumns(docs, new_fields.names)
    inputs = passthrough.set_aside(source=source)
    schema = StructType([*inputs.schema.fields[:-1], *new_fields])

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "source"):
            yield pa.record_batch(
                [*batch.columns[:-1], *compute(batch["source"])], schema.names
            )

    return passthrough.restore(inputs.mapInArrow(append_columns, schema))
