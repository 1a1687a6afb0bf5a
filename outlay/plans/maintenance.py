"""Table maintenance: compact load folders and delete rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.sources.output import Load


def _rebalance(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance")


def compact(load: Load) -> list[str]:
    """Compact each multi-folder table into one folder and return the compacted table names."""
    fragmented_tables = [
        name for name in load.row_counts() if len(load.folders(name)) > 1
    ]
    for name in fragmented_tables:
        load.rewrite(name, load.folder_sizes(name), _rebalance)
    return fragmented_tables


def compact_small_folders(
    load: Load,
    name: str,
    max_folders: int,
    combine: Callable[[DataFrame], DataFrame] = _rebalance,
) -> None:
    """Compact a table's smaller folders with ``combine`` if it has more than ``max_folders``.

    A folder larger than all smaller ones combined is skipped. A row's folder therefore at least
    doubles in size on each rewrite, which limits write amplification for streaming loads.
    """
    sizes = load.folder_sizes(name)
    if len(sizes) <= max_folders:
        return
    candidates = sorted(sizes, key=sizes.get)
    while candidates and sizes[candidates[-1]] > sum(
        sizes[folder] for folder in candidates[:-1]
    ):
        candidates.pop()
    if len(candidates) > 1:
        load.rewrite(name, candidates, combine)


def delete_rows(load: Load, name: str, keys: DataFrame) -> int:
    """Delete rows that match ``keys`` on all of its columns and return the number deleted.

    The search scans only the key columns, and only folders containing a match are rewritten.
    """
    count_before = load.row_count(name)
    load_id = F.regexp_extract(F.input_file_name(), ".*(/load=[^/]+)", 1).alias(
        "load_id"
    )
    key_locations = load.table(name).select(*keys.columns, load_id).distinct()
    # Safe to collect: at most one row per folder.
    matches = (
        key_locations.join(keys, keys.columns, "left_semi")
        .select("load_id")
        .distinct()
        .collect()
    )
    folders = [
        f for f in load.folder_sizes(name) if any(row.load_id in f for row in matches)
    ]
    if folders:
        load.rewrite(
            name, folders, lambda rows: rows.join(keys, keys.columns, "left_anti")
        )
    return count_before - load.row_count(name)
