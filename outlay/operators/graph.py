"""Graph algorithms over names linked by a shared code, such as a post code or a contract.

``memberships`` has one row per ``name`` and ``code``. Names that share a code are never expanded
into all pairs, so the row count stays linear in the number of names. Every iteration is
materialized to shared storage, which keeps plans short and makes executor loss cheap to recover.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from outlay.operators.skew import build_lookup_table, with_group_aggregates
from outlay.operators.staging import union_all
from outlay.sources.scratch import materialize, materialize_with_count


def build_edges_by_code(memberships: DataFrame) -> DataFrame:
    """Build edges (``name``, ``other``) from each name to the minimum name with the same code."""
    hubs = build_lookup_table(memberships, ["code"], F.min("name").alias("other"))
    return memberships.join(hubs, "code").select("name", "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``name`` and ``component`` for every name that has an edge to another.

    A component is labelled by one of its names. Each iteration contracts every vertex into the one
    with the lowest hash within two hops, which shrinks a path of any length by a constant factor
    (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    """
    edges, edge_count = _materialize_edges(edges)
    mappings = []
    while edge_count or not mappings:
        mapping = materialize(
            _merge_neighbourhoods(edges, seed=len(mappings)), "merged"
        )
        mappings.append(mapping)
        contracted = edges.join(mapping, "name").join(
            mapping.toDF("other", "far_end"), "other"
        )
        edges, edge_count = _materialize_edges(
            contracted.select("component", "far_end")
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = mapping.join(
            components.toDF("component", "later"), "component", "left"
        )
        components = resolved.select(
            "name", F.coalesce("later", "component").alias("component")
        )
    return components


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    endpoints = edges.columns
    ordered = edges.select(
        F.least(*endpoints).alias("name"), F.greatest(*endpoints).alias("other")
    )
    return materialize_with_count(ordered.filter("name != other").distinct(), "links")


def _merge_neighbourhoods(edges: DataFrame, seed: int) -> DataFrame:
    def priority(column: str) -> Column:
        return F.struct(
            F.xxhash64(column, F.lit(seed)).alias("hash"), F.col(column).alias("name")
        )

    symmetric_edges = edges.unionByName(edges.toDF("other", "name"))
    min_priority = F.min(F.least(priority("name"), priority("other"))).alias("lowest")
    within_one_hop = build_lookup_table(symmetric_edges, ["other"], min_priority)
    within_two_hops = symmetric_edges.join(within_one_hop, "other").groupBy("name")
    return within_two_hops.agg(F.min("lowest")["name"].alias("component"))


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``name``, ``hops`` and nearest ``source`` for every name reachable from ``sources``.

    Ties go to the minimum source name. This is a multi-source breadth-first search that advances
    one hop per iteration until it finds no new name. Codes with a single name add no edges and
    are dropped first, and every other code is dropped once it has been visited.
    """
    start = sources.select(
        "name", F.lit(0).alias("hops"), F.col("name").alias("source")
    )
    frontier, reached_count = materialize_with_count(start.distinct(), "frontier")
    frontiers = [frontier]
    counted = with_group_aggregates(
        memberships.dropna(subset="code"), ["code"], names=F.count("*")
    )
    unvisited = counted.filter("names > 1")
    min_source = F.min("source").alias("source")
    has_new_names = F.col("known") < F.col("names")
    while reached_count:
        known_count = F.count("*").alias("known")
        codes = build_lookup_table(
            unvisited.join(frontier, "name"), ["code"], min_source, known_count
        )
        observation = Observation()
        step = unvisited.join(codes, "code", "left")
        step = materialize(
            step.observe(observation, F.count_if(has_new_names).alias("rows")), "hop"
        )
        # This includes part of the previous frontier, but those names have no unvisited codes left.
        frontier = build_lookup_table(step.filter(has_new_names), ["name"], min_source)
        hops = F.lit(len(frontiers)).alias("hops")
        frontiers.append(step.filter(has_new_names).select("name", hops, "source"))
        unvisited = step.filter(F.isnull("known")).select(counted.columns)
        reached_count = observation.get["rows"]
    nearest = F.min(F.struct("hops", "source")).alias("nearest")
    return union_all(frontiers).groupBy("name").agg(nearest).select("name", "nearest.*")
