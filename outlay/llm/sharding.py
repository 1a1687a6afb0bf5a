"""Partition documents into size-balanced shards by histogram sort (Kalé and Krishnan, 1993).

Each iteration counts the exact bytes below a few thousand candidate boundaries, and the next one
refines only the splitters that are still too far from their targets. The iterations scan a narrow
table of keys and sizes; the documents themselves are shuffled once.

The sort key is a hash of the text followed by a hash of the id. This randomizes shard contents and
keeps duplicate texts adjacent, splitting them across shards only where balancing requires it.
"""

import json
import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.llm.columns import PassthroughColumns, document_id, document_text
from outlay.sources.scratch import materialize

ROW_OVERHEAD = 16
_ID_BITS = 30
_KEY_BITS = 32 + _ID_BITS


@dataclass(frozen=True)
class BalanceConfig:
    """Settings for the splitter search.

    A splitter may deviate from its target by ``tolerance`` times a range's size in bytes; if no row
    boundary is that close, the nearest is used. Shards larger than ``task_bytes`` are sorted as
    multiple ranges. Each iteration counts about ``probes`` histogram cells, or two per unresolved
    splitter if that is more.
    """

    tolerance: float = 0.001
    task_bytes: int = 256 << 20
    probes: int = 8192


class Boundary(NamedTuple):
    """A sort key with the exact number of bytes and rows that sort below it."""

    key: int
    bytes_below: int
    rows_below: int


def assign_shards(
    docs: DataFrame, num_shards: int, config: BalanceConfig = BalanceConfig()
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (the row's zero-based position in its shard).

    ``size`` is the text's UTF-8 byte length (0 for null) plus a fixed overhead. Ids may be null.
    Rows with the same id and text get consecutive slots in one shard. Small inputs may leave some
    shards empty. Input columns are preserved unless they share a name with an added column.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    passthrough = PassthroughColumns(docs, ["size", "shard", "slot"])
    size = (
        F.zeroifnull(F.octet_length(F.col("text").cast("string"))).cast("bigint")
        + ROW_OVERHEAD
    )
    df = passthrough.set_aside(key=_sort_key(), size=size, id=document_id())
    keys = materialize(df.select("key", "size"), "keys")
    end = Boundary(
        1 << _KEY_BITS, *keys.agg(F.zeroifnull(F.sum("size")), F.count("*")).first()
    )
    ranges_per_shard = max(
        math.ceil(end.bytes_below / num_shards / config.task_bytes), 1
    )
    starts = find_splitters(keys, end, num_shards * ranges_per_shard, config)

    slot_offsets = [
        start.rows_below - starts[i - i % ranges_per_shard].rows_below
        for i, start in enumerate(starts)
    ]
    with_range = df.withColumn(
        "range", _search_floor_index([start.key for start in starts], F.col("key"))
    )
    row_index = (
        F.row_number().over(Window.partitionBy("range").orderBy("key", "id", "size"))
        - 1
    )
    sharded = with_range.repartitionById(len(starts), "range").withColumns(
        {
            "shard": F.floor(F.col("range") / ranges_per_shard).cast("int"),
            "slot": F.get(_array_literal(slot_offsets), "range") + row_index,
        }
    )
    return passthrough.restore(sharded)


def write_shards(
    docs: DataFrame, path: str, num_shards: int, config: BalanceConfig = BalanceConfig()
) -> None:
    """Write a new Parquet dataset partitioned by shard (``shard=N``), with rows sorted by slot."""
    sharded = assign_shards(docs, num_shards, config).sortWithinPartitions(
        "shard", "slot"
    )
    sharded.write.partitionBy("shard").parquet(path)


def find_splitters(
    keys: DataFrame, end: Boundary, num_ranges: int, config: BalanceConfig
) -> list[Boundary]:
    """Return the start boundaries of ``num_ranges`` ranges of nearly equal size in bytes.

    ``end`` must be greater than all keys. Each unresolved splitter is known to lie in one *cell*:
    the keys that differ only in their last ``suffix_bits``. Each iteration subdivides those cells.
    """
    bytes_per_range = end.bytes_below / num_ranges
    origin = Boundary(0, 0, 0)
    splitters = [origin] * num_ranges
    unresolved = dict.fromkeys(range(1, num_ranges) if end.rows_below else (), origin)
    suffix_bits = _KEY_BITS
    while unresolved:
        cells = {start.key >> suffix_bits: start for start in unresolved.values()}
        split_bits = min(
            max(int(math.log2(config.probes / len(cells))), 1), suffix_bits
        )
        subcells_by_cell = _subdivide_cells(keys, cells, suffix_bits, split_bits)
        for i, start in list(unresolved.items()):
            target, subcells = (
                i * bytes_per_range,
                subcells_by_cell[start.key >> suffix_bits],
            )
            subcell_index = (
                bisect_right(subcells, target, key=lambda cell: cell[0].bytes_below) - 1
            )
            lower, upper, splittable = subcells[subcell_index]
            splitters[i] = min(
                lower, upper, key=lambda edge: abs(edge.bytes_below - target)
            )
            deviation = abs(splitters[i].bytes_below - target)
            if splittable and deviation > config.tolerance * bytes_per_range:
                unresolved[i] = lower
            else:
                del unresolved[i]
        suffix_bits -= split_bits
    return sorted(splitters)


def _subdivide_cells(
    keys: DataFrame, cells: dict[int, Boundary], suffix_bits: int, split_bits: int
) -> dict[int, list[tuple[Boundary, Boundary, bool]]]:
    """Return each cell's non-empty subcells in order, as (lower, upper, has multiple keys)."""
    subcell_bits = suffix_bits - split_bits
    keys_in_cells = keys.filter(
        f"shiftright(key, {suffix_bits}) IN ({', '.join(map(str, cells))})"
    )
    histogram = keys_in_cells.groupBy(F.shiftright("key", subcell_bits)).agg(
        F.sum("size"), F.count("*"), F.min("key") < F.max("key")
    )
    subcells_by_cell = {}
    for cell, rows in groupby(
        sorted(histogram.collect()), key=lambda row: row[0] >> split_bits
    ):
        edge, subcells_by_cell[cell] = cells[cell], []
        for prefix, size, count, splittable in rows:
            lower = edge._replace(key=prefix << subcell_bits)
            edge = Boundary(
                prefix + 1 << subcell_bits,
                edge.bytes_below + size,
                edge.rows_below + count,
            )
            subcells_by_cell[cell].append((lower, edge, splittable))
    return subcells_by_cell


def _sort_key() -> Column:
    text_hash = F.shiftrightunsigned(
        F.xxhash64(document_text()), 64 - _KEY_BITS + _ID_BITS
    )
    id_hash = F.shiftrightunsigned(F.xxhash64(document_id()), 64 - _ID_BITS)
    return F.shiftleft(text_hash, _ID_BITS) + id_hash


def _array_literal(values: Sequence[int]) -> Column:
    # JSON keeps the list as a single constant; an array literal needs one expression per element.
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")


def _search_floor_index(sorted_values: Sequence[int], value: Column) -> Column:
    """Return the index of the last element that is at most ``value``, using binary search."""
    array = _array_literal(sorted_values)
    steps = [1 << power for power in reversed(range(len(sorted_values).bit_length()))]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda i, step: F.when(F.get(array, i + step) <= value, i + step).otherwise(i),
    )
