"""Warehouse corrections: restate files, purge or reinstate suppliers, and deduplicate dimensions.

Corrections never reuse a surrogate key, so downstream data built on existing keys stays valid.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.operators.cleaning import NameMask
from outlay.operators.dimensions import with_surviving_key
from outlay.operators.screening import KEPT, NAME_LIST, XML_LIST, BlockedNames
from outlay.operators.staging import union_extracts
from outlay.operators.star import (
    DIMENSIONS,
    FACTS,
    NAMED_DIMENSIONS,
    SUPPLIER,
    Dimension,
    StarSchema,
)
from outlay.plans.blocklists import Blocklists, load_blocklists
from outlay.plans.maintenance import delete_rows
from outlay.plans.staging import SCREENED_TABLES, append_screened
from outlay.plans.warehouse import (
    BLOCKED_FACTS,
    BLOCKED_SUPPLIERS,
    RESTATED_FILES,
    SOURCE_TRACKED_TABLES,
    load_screened_lines,
    add_payments,
    append_facts,
    copy_dimensions,
    reset_warehouse,
    retired_keys_table,
)
from outlay.session import run_concurrently
from outlay.sources.output import Load
from outlay.sources.scratch import materialize

log = logging.getLogger(__name__)


def delete_file_records(load: Load, files: DataFrame) -> DataFrame:
    """Delete the lines and facts for each ``source_file`` in ``files`` and return the file names.

    Dimension members are retained. Only the loads that ingested those files are rewritten. The
    files can then be merged again.
    """
    file_names = materialize(files.select("source_file").distinct(), "withdrawn")
    tables = [table for table in SOURCE_TRACKED_TABLES if load.row_count(table)]
    deleted_counts = run_concurrently(
        load.spark, *(partial(delete_rows, load, t, file_names) for t in tables)
    )
    load.notes["withdrawal"] = dict(zip(tables, deleted_counts))
    log.info("Rows withdrawn: %s", load.notes["withdrawal"])
    return file_names


def restate_extracts(
    load: Load, staged: DataFrame, blocklists: Blocklists, mask: NameMask = NameMask()
) -> StarSchema:
    """Upsert staged files, replacing any data previously loaded under the same file name.

    ``restated_files`` records each file name with the output folder version that restated it.
    """
    restate_lines(load, staged, load_blocklists(load, blocklists), mask)
    return StarSchema(load.table)


def restate_lines(
    load: Load,
    staged: DataFrame,
    blocked_names: BlockedNames,
    mask: NameMask = NameMask(),
) -> int:
    """Like ``restate_extracts``, with preloaded blocklists. Return the number of facts removed."""
    file_names = delete_file_records(load, staged)
    run_concurrently(
        load.spark,
        lambda: add_payments(load, staged, blocked_names, mask),
        lambda: load.append(
            RESTATED_FILES, file_names.withColumn("version", F.lit(load.version))
        ),
    )
    return load.notes["withdrawal"].get(FACTS, 0)


def purge_warehouse(
    load: Load, blocklists: Blocklists, source_star: StarSchema | None = None
) -> None:
    """Move blocked suppliers and their facts from the warehouse into separate tables.

    Operates on the output folder's warehouse, or rebuilds it from ``source_star`` if given.
    Dimension members and facts are published together, so readers never see orphaned facts.
    """
    if source_star is not None:
        reset_warehouse(load)
    purge_blocked_suppliers(load, load_blocklists(load, blocklists), source_star)


def purge_blocked_suppliers(
    load: Load, blocked_names: BlockedNames, source_star: StarSchema | None = None
) -> int:
    """Purge suppliers using preloaded blocklists and return the number of facts removed."""
    star = source_star or StarSchema(load.table)
    suppliers = star[SUPPLIER]
    facts = star.traced_facts
    load.forget(SUPPLIER.table, FACTS)
    _append_screened_members(load, suppliers, facts, blocked_names)
    load.notes["purge"] = {
        name: load.rows_added[name] for name in (BLOCKED_SUPPLIERS, BLOCKED_FACTS)
    }
    log.info("Deleted from the warehouse: %s", load.notes["purge"])
    return load.notes["purge"][BLOCKED_FACTS]


def reinstate_suppliers(
    load: Load, blocklists: Blocklists, mask: NameMask = NameMask()
) -> DataFrame:
    """Restore payments for suppliers that are no longer on the current ``blocklists``.

    Covers both lines blocked at load time and facts purged later, without scanning the existing
    fact table. Returns the facts added by this load, with counts in ``notes["reinstatement"]``.
    """
    blocked_names = load_blocklists(load, blocklists)
    if BLOCKED_SUPPLIERS in load:
        suppliers = load.table(BLOCKED_SUPPLIERS).drop("outcome")
        facts = load.table(BLOCKED_FACTS)
        load.forget(BLOCKED_SUPPLIERS, BLOCKED_FACTS)
        _append_screened_members(load, suppliers, facts, blocked_names)
    blocked_line_tables = [SCREENED_TABLES[XML_LIST], SCREENED_TABLES[NAME_LIST]]
    if any(map(load.row_count, blocked_line_tables)):
        lines = union_extracts(map(load.table, blocked_line_tables))
        load.forget(*blocked_line_tables)
        load_screened_lines(
            load, append_screened(load, lines, blocked_names, mask)[KEPT]
        )
    restored = load.added(FACTS)
    counts = restored.agg(F.count_distinct(SUPPLIER.key), F.count("*")).first()
    load.notes["reinstatement"] = dict(zip(("suppliers", "facts"), counts))
    log.info("Reinstated: %s", load.notes["reinstatement"])
    return restored


def _append_screened_members(
    load: Load, suppliers: DataFrame, facts: DataFrame, blocked_names: BlockedNames
) -> None:
    """Screen suppliers and append them and their facts to the warehouse or the blocked tables."""
    screened = blocked_names.with_outcome(suppliers, SUPPLIER.value)
    blocked_suppliers = load.route(
        screened,
        F.when(F.col("outcome") == KEPT, SUPPLIER.table).otherwise(BLOCKED_SUPPLIERS),
        {SUPPLIER.table: suppliers.columns, BLOCKED_SUPPLIERS: screened.columns},
    )[BLOCKED_SUPPLIERS]
    blocked_facts = facts.join(blocked_suppliers, SUPPLIER.key, "left_semi").select(
        *facts.columns
    )
    run_concurrently(
        load.spark,
        lambda: append_facts(
            load, facts.join(blocked_suppliers, SUPPLIER.key, "left_anti")
        ),
        lambda: load.append(BLOCKED_FACTS, blocked_facts),
    )


def deduplicate_dimensions(load: Load, source_star: StarSchema | None = None) -> None:
    """Deduplicate each named dimension by name and remap facts to the surviving keys.

    Operates on the output folder's warehouse, or rebuilds it from ``source_star`` if given.
    Reports that group by name are unaffected.
    """
    if source_star is not None:
        reset_warehouse(load)
        copy_dimensions(
            load, {d: source_star[d] for d in DIMENSIONS}, source_star.facts
        )
    facts = (source_star or StarSchema(load.table)).traced_facts

    def retire_duplicate_keys(dimension: Dimension) -> DataFrame:
        members = with_surviving_key(load.table(dimension.table), dimension)
        key = dimension.key
        retired_table = retired_keys_table(dimension)
        load.forget(dimension.table)
        return load.route(
            members,
            F.when(F.col(key) == F.col("surviving_key"), dimension.table).otherwise(
                retired_table
            ),
            {
                dimension.table: (key, dimension.value),
                retired_table: (key, "surviving_key"),
            },
        )[retired_table]

    key_mappings = run_concurrently(
        load.spark, *(partial(retire_duplicate_keys, d) for d in NAMED_DIMENSIONS)
    )
    has_retired_keys = any(
        load.rows_added[retired_keys_table(d)] for d in NAMED_DIMENSIONS
    )
    if source_star is None and not has_retired_keys:
        return

    def remap_keys(df: DataFrame) -> DataFrame:
        for dimension, key_mapping in zip(NAMED_DIMENSIONS, key_mappings):
            df = (
                df.join(key_mapping, dimension.key, "left")
                .withColumn(dimension.key, F.coalesce("surviving_key", dimension.key))
                .select(*df.columns)
            )
        return df

    load.forget(FACTS)
    append_facts(load, remap_keys(facts))
    if BLOCKED_FACTS in load:
        load.replace(BLOCKED_FACTS, remap_keys(load.table(BLOCKED_FACTS)))
