"""Build and incrementally load the star schema.

Initial, incremental and streaming loads share the same steps: an initial load merges into an empty
warehouse, and a stream runs one merge per micro-batch.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.errors import DataQualityError, OutputFolderError
from outlay.operators.cleaning import NameMask
from outlay.operators.dimensions import (
    build_fact,
    fingerprint,
    select_dimension_values,
    build_new_members,
    validate_keys,
)
from outlay.operators.screening import KEPT, BlockedNames
from outlay.operators.staging import union_all
from outlay.operators.star import (
    DATE,
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_PARTITION,
    FACTS,
    Dimension,
    StarSchema,
)
from outlay.plans.blocklists import Blocklists, load_blocklists
from outlay.plans.staging import (
    CONVERSION_FAILURES,
    SCREENED_TABLES,
    append_conversion_failures,
    append_screened,
)
from outlay.session import run_concurrently
from outlay.sources.output import Load

log = logging.getLogger(__name__)

LOADED_FILES = "loaded_files"
BLOCKED_SUPPLIERS = "barred_suppliers"
BLOCKED_FACTS = "barred_facts"
RESTATED_FILES = "restated_files"
# Tables that track row-level lineage in a ``source_file`` column.
SOURCE_TRACKED_TABLES = (
    *SCREENED_TABLES.values(),
    CONVERSION_FAILURES,
    LOADED_FILES,
    FACTS,
    BLOCKED_FACTS,
)

# Metadata: the max surrogate key per dimension. Avoids a full fact table scan on every merge.
_KEY_HIGH_WATER_MARKS = "highest_keys"
# Metadata: each copied dimension's source fingerprint and the offset above which new keys start.
_ORIGINS = "origins"
# Metadata: whether batch jobs or a stream write to the warehouse.
_WRITER_TYPE_KEY = "fed_by"


def load_warehouse(
    load: Load, staged: DataFrame, blocklists: Blocklists, mask: NameMask = NameMask()
) -> StarSchema:
    """Clean, screen and load staged rows into a new star schema, replacing any existing one."""
    reset_warehouse(load)
    return merge_extracts(load, staged, blocklists, mask)


def merge_extracts(
    load: Load, staged: DataFrame, blocklists: Blocklists, mask: NameMask = NameMask()
) -> StarSchema:
    """Incrementally load staged rows, skipping source files that are already loaded."""
    add_new_files(load, staged, load_blocklists(load, blocklists), mask)
    return StarSchema(load.table)


def add_new_files(
    load: Load,
    staged: DataFrame,
    blocked: BlockedNames,
    mask: NameMask = NameMask(),
    apart: DataFrame | None = None,
) -> None:
    """Load new source files as ``merge_extracts`` does, using preloaded blocklists."""
    claim_warehouse_writer(load, "batch jobs")
    if LOADED_FILES in load:
        new_rows = staged.join(load.table(LOADED_FILES), "source_file", "left_anti")
        staged = new_rows.select(*staged.columns)
    add_payments(load, staged, blocked, mask, apart)


def claim_warehouse_writer(load: Load, writer_type: str) -> None:
    """Register the warehouse's writer type, raising if a different type is already registered.

    Batch jobs track progress by file name and streams by checkpoint, so mixing them would
    duplicate some rows and skip others.
    """
    if (current := load.notes.setdefault(_WRITER_TYPE_KEY, writer_type)) != writer_type:
        raise OutputFolderError(f"The warehouse in {load.path} is fed by {current}")


def add_payments(
    load: Load,
    staged: DataFrame,
    blocked: BlockedNames,
    mask: NameMask = NameMask(),
    apart: DataFrame | None = None,
) -> None:
    """Clean and screen rows, add new dimension members, and append one fact per retained row.

    ``staged`` is scanned once; later steps read only the columns they need from cleaned staging.
    At the cost of a second scan, rows whose ``source_file`` is in ``apart`` are written to separate
    folders, so that deleting them later does not rewrite the remaining files' data.
    """
    if FACTS in load:
        _require_dimensions(load)
    batches = [staged]
    if apart is not None:
        joins = (
            staged.join(apart, "source_file", how) for how in ("left_anti", "left_semi")
        )
        batches = [batch.select(*staged.columns) for batch in joins]
    written = [append_screened(load, batch, blocked, mask) for batch in batches]
    all_rows = union_all(table for routed in written for table in routed.values())
    file_row_counts = all_rows.groupBy("source_file").agg(
        F.count("*").alias("row_count")
    )
    run_concurrently(
        load.spark,
        lambda: load_screened_lines(load, *(routed[KEPT] for routed in written)),
        lambda: load.append(LOADED_FILES, file_row_counts),
    )


def load_screened_lines(load: Load, *batches: DataFrame) -> None:
    """Load dimension members and facts from rows that are already cleaned and screened.

    Members are built from the union of all batches. Each batch's facts go to a separate folder.
    """
    screened = union_all(batches)
    members, _ = run_concurrently(
        load.spark,
        lambda: _append_members(load, screened, DIMENSIONS),
        lambda: append_conversion_failures(load, screened),
    )

    def add_facts() -> None:
        for batch in batches:
            append_facts(load, build_fact(batch, members, carried=["source_file"]))

    run_concurrently(load.spark, lambda: validate_keys(members), add_facts)


def check_conversions(load: Load, max_failure_rate: float) -> None:
    """Raise if any file in this load exceeds the allowed rate of date or amount parse failures.

    Occasional failures are expected. A high rate indicates that a publisher changed its format.
    """
    failures = load.added(CONVERSION_FAILURES).groupBy("source_file").count()
    file_stats = failures.join(load.added(LOADED_FILES), "source_file")
    failure_rate = F.col("count") / F.col("row_count")
    worst = (
        file_stats.filter(failure_rate > max_failure_rate)
        .orderBy(failure_rate.desc())
        .first()
    )
    if worst:
        raise DataQualityError(
            f"{worst['count']} of the {worst.row_count} lines of {worst.source_file} have a date"
            " or an amount that does not convert"
        )


def build_dimensions(
    load: Load,
    cleaned: DataFrame,
    blocklists: Blocklists,
    dimensions: Sequence[Dimension],
) -> dict[Dimension, DataFrame]:
    """Build only the dimension tables from screened rows, replacing any existing ones."""
    if FACTS in load:
        raise OutputFolderError(f"New keys would not fit the facts in {load.path}")
    reset_dimensions(load, dimensions)
    return extend_dimensions(load, cleaned, blocklists, dimensions)


def extend_dimensions(
    load: Load,
    cleaned: DataFrame,
    blocklists: Blocklists,
    dimensions: Sequence[Dimension],
) -> dict[Dimension, DataFrame]:
    """Append new dimension members from screened rows and validate the dimension keys.

    Existing members are never updated. Returns the full dimension tables.
    """
    claim_warehouse_writer(load, "batch jobs")
    blocked = load_blocklists(load, blocklists)
    members = _append_members(
        load, select_dimension_values(cleaned, blocked, dimensions), dimensions
    )
    validate_keys(members)
    return members


def _append_members(
    load: Load, df: DataFrame, dimensions: Sequence[Dimension]
) -> dict[Dimension, DataFrame]:
    max_keys = load.notes.setdefault(_KEY_HIGH_WATER_MARKS, {})

    def extend_dimension(dimension: Dimension) -> DataFrame:
        name = dimension.table
        existing = load.table(name) if name in load else None
        max_key = max_keys.get(name, 0)
        rows_before = load.row_count(name)
        load.append(
            name, build_new_members(df, dimension, existing, first_key=max_key + 1)
        )
        if dimension != DATE:
            max_keys[name] = max_key + load.row_count(name) - rows_before
        return load.table(name)

    tables = run_concurrently(
        load.spark, *(partial(extend_dimension, dim) for dim in dimensions)
    )
    return dict(zip(dimensions, tables))


def reset_warehouse(load: Load) -> None:
    """Drop the facts, dimensions and associated tracking metadata from this load."""
    load.forget(*SOURCE_TRACKED_TABLES, BLOCKED_SUPPLIERS, RESTATED_FILES)
    load.notes.pop(_WRITER_TYPE_KEY, None)
    reset_dimensions(load, DIMENSIONS)


def reset_dimensions(load: Load, dimensions: Sequence[Dimension]) -> None:
    """Reset the dimensions so that their surrogate keys restart at 1."""
    for dimension in dimensions:
        load.forget(dimension.table, retired_keys_table(dimension))
        for metadata_key in (_KEY_HIGH_WATER_MARKS, _ORIGINS):
            load.notes.get(metadata_key, {}).pop(dimension.table, None)


def copy_dimensions(
    load: Load, members: Mapping[Dimension, DataFrame], facts: DataFrame | None = None
) -> None:
    """Copy each source dimension to the output folder, or reuse an existing copy.

    New surrogate keys start above the max key in ``members`` and ``facts``, so that an orphaned
    fact cannot join to an unrelated new member. Raises if a dimension in the output folder has a
    different source, or if its new keys could collide with those in ``facts``.
    """
    max_keys, origins = (
        load.notes.setdefault(key, {}) for key in (_KEY_HIGH_WATER_MARKS, _ORIGINS)
    )

    def copy_dimension(dimension: Dimension) -> None:
        name, source = dimension.table, members[dimension]
        source_hash = fingerprint(source)
        max_key = _get_max_key(dimension, source, facts)
        if name not in load:
            load.replace(name, source)
            origins[name], max_keys[name] = {
                "source": source_hash,
                "keys_above": max_key,
            }, max_key
        elif origins.get(name, {}).get("source") != source_hash:
            raise OutputFolderError(
                f"{name} in {load.path} is not a copy of the stored dimension"
            )
        elif origins[name]["keys_above"] < max_key:
            raise OutputFolderError(
                f"{name} in {load.path} gives out keys that stored facts use"
            )

    run_concurrently(load.spark, *(partial(copy_dimension, dim) for dim in members))


def _get_max_key(
    dimension: Dimension, members: DataFrame, facts: DataFrame | None
) -> int:
    """Return the max key in use, or 0 for the date dimension, whose keys do not auto-increment."""
    if dimension == DATE:
        return 0
    keys = union_all(
        df.select(dimension.key) for df in (members, facts) if df is not None
    )
    return keys.agg(F.max(dimension.key)).first()[0] or 0


def copy_warehouse(load: Load, source: StarSchema) -> None:
    """Copy the source warehouse to the output folder, or reuse an existing copy."""
    members = {dimension: source[dimension] for dimension in DIMENSIONS}
    tasks = [lambda: copy_dimensions(load, members, source.facts)]
    if FACTS in load:
        _require_dimensions(load)
    else:
        tasks.append(lambda: append_facts(load, source.traced_facts))
    run_concurrently(load.spark, *tasks)


def _require_dimensions(load: Load) -> None:
    if missing := [
        dimension.table for dimension in DIMENSIONS if dimension.table not in load
    ]:
        raise OutputFolderError(f"{load.path} holds facts without {', '.join(missing)}")


def retired_keys_table(dimension: Dimension) -> str:
    """Return the name of the table mapping keys retired by member merges to ``surviving_key``."""
    return f"retired_{dimension.key}s"


def append_facts(load: Load, facts: DataFrame) -> None:
    """Append facts with their ``source_file``, partitioned by payment month."""
    month = F.expr("date_key div 100").alias(FACT_PARTITION)
    load.append(
        FACTS, facts.select(*FACT_COLUMNS, "source_file", month), FACT_PARTITION
    )
