"""Test the distributed operators against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from outlay.errors import DataQualityError
from outlay.operators import sampling
from outlay.operators.dimensions import validate_keys
from outlay.operators.graph import (
    connected_components,
    build_edges_by_code,
    find_nearest_sources,
)
from outlay.operators.quantiles import exact_quantiles
from outlay.operators.ranking import number_rows, rank_all, top_k_per_group
from outlay.operators.sampling import stratified_sample, with_sampling_hash
from outlay.operators.similarity import fuzzy_join, fuzzy_self_join
from outlay.operators.star import SUPPLIER
from outlay.session import session_settings
from tests.compare import sort_rows

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def amounts():
    """Return (group, amount) rows: a third are tied; the rest are clustered, spread out or null."""
    rng = random.Random(4)

    def generate_amount():
        wide_value = rng.randrange(-(10 ** rng.randrange(9)), 10 ** rng.randrange(18))
        pence = rng.choice(
            [
                100_000,
                100_000,
                100_000 + rng.randrange(-900, 900),
                wide_value,
                wide_value,
                None,
            ]
        )
        return None if pence is None else Decimal(pence).scaleb(-2)

    return [(rng.choice("aaab"), generate_amount()) for _ in range(1200)] + [
        ("c", None),
        ("d", Decimal(5)),
    ]


def expected_rank_and_running_total(rows, group, amount):
    non_null = [value for key, value in rows if key == group and value is not None]
    higher = [value for value in non_null if amount is None or value > amount]
    return len(higher) + 1, sum(higher) + non_null.count(amount) * (amount or 0)


def test_ranks_and_cumulative_sums(spark, amounts):
    df = spark.createDataFrame(amounts, "kind string, amount decimal(18,2)")
    expected = [
        (*row, *expected_rank_and_running_total(amounts, *row)) for row in amounts
    ]
    with session_settings(spark, NO_PARTITION_COALESCING):
        assert sort_rows(
            rank_all(df, "amount", ["kind"], cumulative="so_far")
        ) == sort_rows(expected)
    expected_top_k = [row[:3] for row in expected if row[2] <= 90]
    assert sort_rows(top_k_per_group(df, "amount", ["kind"], 90)) == sort_rows(
        expected_top_k
    )


def test_exact_quantiles(spark, amounts):
    fractions = {f"q{n}": Fraction(n, 20) for n in (1, 5, 7, 10, 15, 16, 20)}
    expected = []
    for group in "abd":
        ordered = sorted(
            amount for key, amount in amounts if key == group and amount is not None
        )
        ranks = (math.ceil(fraction * len(ordered)) for fraction in fractions.values())
        expected.append((group, *(ordered[rank - 1] for rank in ranks)))
    df = spark.createDataFrame(amounts, "kind string, amount decimal(18,2)")
    assert sort_rows(exact_quantiles(df, "amount", "kind", fractions)) == expected


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    names = [
        f"{prefix}{number}"
        for prefix in ("", " ", "é", "𝔉", "￮")
        for number in range(400)
    ]
    df = spark.createDataFrame([(name,) for name in names], "name string")
    with session_settings(spark, NO_PARTITION_COALESCING):
        numbered = number_rows(df, "name", "number", first=2**40)
        assert len(numbered.inputFiles()) > 1
        assert sort_rows(numbered) == [
            (name, n) for n, name in enumerate(sorted(names), start=2**40)
        ]


@pytest.mark.parametrize("keys", [[1, 2, 2], [1, None]])
def test_duplicate_or_null_dimension_keys_fail_validation(spark, keys):
    members = spark.createDataFrame([(key,) for key in keys], "supplier_key long")
    with pytest.raises(DataQualityError, match="dim_supplier"):
        validate_keys({SUPPLIER: members})


def distances_from(start, memberships):
    names_by_code = defaultdict(set)
    codes_by_name = defaultdict(set)
    for name, code in memberships:
        if code is not None:
            names_by_code[code].add(name)
            codes_by_name[name].add(code)
    distances, queue = {start: 0}, [start]
    for name in queue:
        for neighbour in {
            n for code in codes_by_name[name] for n in names_by_code[code]
        } - distances.keys():
            distances[neighbour] = distances[name] + 1
            queue.append(neighbour)
    return distances


def make_membership_graph(chain_length):
    """Build a graph with name-ordered and shuffled chains, a clique, random edges and isolated nodes."""
    rng = random.Random(5)
    rows = [(f"office{n}", "office") for n in range(60)] + [
        ("loner", "own"),
        ("unknown", None),
    ]
    rows += [
        (f"random{rng.randrange(80)}", f"code{rng.randrange(80)}") for _ in range(110)
    ]
    for prefix, node_ids in (
        ("a", range(chain_length)),
        ("b", rng.sample(range(999), chain_length)),
    ):
        for position, node_id in enumerate(node_ids):
            rows += [
                (f"{prefix}{node_id:03}", f"{prefix}{position + offset}")
                for offset in (0, 1)
            ]
    return rows + [("nameless", None)]


def test_connected_components_with_long_chains_and_high_degree_codes(spark):
    rows = make_membership_graph(chain_length=200)
    edges = build_edges_by_code(spark.createDataFrame(rows, "name string, code string"))
    components = defaultdict(list)
    for name, component in connected_components(edges).collect():
        components[component].append(name)
    expected = {tuple(sorted(distances_from(name, rows))) for name, _ in rows}
    assert sort_rows(map(sorted, components.values())) == sort_rows(
        names for names in expected if len(names) > 1
    )


def test_nearest_sources(spark):
    rows = make_membership_graph(chain_length=14)
    sources = ["a000", "a004", "office7", "office3", "random1", "random2", "unknown"]
    source_distances = defaultdict(list)
    for source in sources:
        for name, hops in distances_from(source, rows).items():
            source_distances[name].append((hops, source))
    result = find_nearest_sources(
        spark.createDataFrame(rows, "name string, code string"),
        spark.createDataFrame([(name,) for name in sources * 2], "name string"),
    )
    assert sort_rows(result) == sort_rows(
        (name, *min(candidates)) for name, candidates in source_distances.items()
    )


def edit_distance(text, target):
    previous_row = range(len(target) + 1)
    for i, char in enumerate(text, start=1):
        current_row = [i]
        for diagonal, up, target_char in zip(previous_row, previous_row[1:], target):
            current_row.append(
                min(diagonal + (char != target_char), up + 1, current_row[-1] + 1)
            )
        previous_row = current_row
    return previous_row[-1]


@pytest.mark.parametrize("crowded_bucket", [1000, 3, 0])
def test_fuzzy_join_finds_all_pairs_at_any_bucket_split_threshold(
    spark, crowded_bucket
):
    rng = random.Random(6)

    def add_typos(text):
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "𝔉"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    stems = [
        "".join(rng.choices("abcé", k=size)) for size in (1, 2, 3, 5, 6, 7, 9, 13, 24)
    ]
    stems += [stem + "onbehalfofthecommittee" * 2 for stem in stems[2:4]]
    texts, targets = ({add_typos(stem) for stem in stems * 9} for _ in range(2))
    pairs = ((a, b) for a in texts for b in targets if abs(len(a) - len(b)) <= 2)
    expected = [(a, b, edits) for a, b in pairs if (edits := edit_distance(a, b)) <= 2]
    dfs = (
        spark.createDataFrame([(t,) for t in side], "t string")
        for side in (texts, targets)
    )
    assert len(expected) > 300
    assert sort_rows(fuzzy_join(*dfs, crowded_bucket)) == sort_rows(expected)


@pytest.mark.parametrize("crowded_bucket", [1000, 3])
def test_fuzzy_self_join_returns_each_pair_once(spark, crowded_bucket):
    rng = random.Random(13)
    texts = {
        "".join(rng.choices("abé", k=rng.randrange(7))) + "ltd" * (n % 3)
        for n in range(200)
    }
    pairs = combinations(sorted(texts, key=lambda text: (len(text), text)), 2)
    expected = [(a, b, edits) for a, b in pairs if (edits := edit_distance(a, b)) <= 2]
    result = fuzzy_self_join(
        spark.createDataFrame([(t,) for t in texts], "t string"), crowded_bucket
    )
    assert len(expected) > 300
    assert sort_rows(result) == sort_rows(expected)


@pytest.fixture(scope="module")
def population(spark):
    """Return strata with edge-case sizes; a third of the largest are duplicates of one row."""
    sizes = {None: 101, 1: 1, 2: 100, 3: 60_000}
    rows = [
        (stratum, min(n, 40_000))
        for stratum, size in sizes.items()
        for n in range(size)
    ]
    return spark.createDataFrame(rows, "area long, number long")


def test_sample_has_exact_sizes_and_treats_duplicates_as_separate_rows(population):
    sample = stratified_sample(population, "area", one_in=100, seed=1).collect()
    sizes = Counter((row.area, row.stratum_rows) for row in sample)
    assert sizes == {(None, 101): 2, (1, 1): 1, (2, 100): 1, (3, 60_000): 600}
    number_counts = Counter(row.number for row in sample if row.area == 3)
    assert number_counts.pop(40_000) == pytest.approx(200, abs=45)
    assert set(number_counts.values()) == {1}
    assert sum(number < 20_000 for number in number_counts) == pytest.approx(
        200, abs=45
    )


def test_sample_depends_on_seed_but_not_on_row_order_or_partitioning(population):
    sample = sort_rows(stratified_sample(population, "area", 100, seed=1))
    repartitioned = population.orderBy(F.desc("number")).repartition(3)
    assert sort_rows(stratified_sample(repartitioned, "area", 100, seed=1)) == sample
    assert sort_rows(stratified_sample(population, "area", 100, seed=2)) != sample


def test_sampling_hashes_do_not_depend_on_block_size(spark):
    duplicates = spark.createDataFrame(
        [(1, None)] * 25 + [(None, 1)] * 7, "a long, b long"
    )
    hashed_rows = sort_rows(with_sampling_hash(duplicates, seed=1, copies_per_block=7))
    assert hashed_rows == sort_rows(with_sampling_hash(duplicates, seed=1))
    assert len({sampling_hash for *_, sampling_hash in hashed_rows}) == 32


def test_sampling_fails_with_too_few_candidates(population, monkeypatch):
    monkeypatch.setattr(sampling, "_SPARE", -12)
    with pytest.raises(Exception, match="Too few candidates"):
        stratified_sample(population, "area", 100, seed=1).collect()
