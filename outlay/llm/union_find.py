"""Connected components using union-find, within and across partitions."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.operators.graph import connected_components
from outlay.operators.skew import with_group_aggregates
from outlay.sources.scratch import materialize, materialize_with_count

LINKS_SCHEMA = "node bigint, root bigint"
LINKS_PER_TASK = 500_000


def find_disjoint_sets(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Map each non-root ``node`` in the edge list to its ``root``, the smallest id in its set.

    Each pass applies all unions at once, attaching the larger root to the smaller, and then
    compresses all paths.
    """
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]})


def find_connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Run ``find_disjoint_sets`` on an edge table of any size, materializing to shared storage.

    Each task receives at most about ``links_per_task`` edges. Sets found by different tasks may
    share ids, and are merged by contracting the forest that they form.
    """
    links, num_links = materialize_with_count(links, "links")
    num_partitions = max(math.ceil(num_links / links_per_task), 1)
    forest = links.repartition(num_partitions).mapInArrow(
        _find_partition_sets, LINKS_SCHEMA
    )
    if num_partitions > 1:
        components = materialize(connected_components(forest), "trees")
        with_roots = with_group_aggregates(
            components, ["component"], root=F.min("name")
        )
        forest = with_roots.select(F.col("name").alias("node"), "root").filter(
            "node != root"
        )
    return materialize(forest, "groups")


def _find_partition_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        left, right = (
            column.to_numpy() for column in pa.Table.from_batches(all_batches).columns
        )
        yield from find_disjoint_sets(left, right).to_batches()
