"""Entity resolution and address history for the suppliers in the extracts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.evaluation import evaluate_once
from outlay.functions.money import payment_aggregates, total
from outlay.functions.names import (
    identifying_code,
    is_valid_identifier,
    member_key,
    normalize_name,
)
from outlay.operators.cleaning import NameMask, filter_named_suppliers
from outlay.operators.dimensions import distinct_names
from outlay.operators.graph import (
    connected_components,
    build_edges_by_code,
    find_nearest_sources,
)
from outlay.operators.ranking import number_rows
from outlay.operators.screening import KEPT, BlockedNames
from outlay.operators.skew import with_group_aggregates
from outlay.sources.scratch import materialize


def list_distinct_suppliers(staged: DataFrame, blocklist: BlockedNames) -> DataFrame:
    """List distinct unblocked raw names in alphabetical order, numbered by ``sort_position``."""
    spellings = blocklist.exclude(staged.select("supplier").distinct())
    numbered = number_rows(
        distinct_names(spellings, "supplier"), "member", "sort_position"
    )
    return numbered.select("supplier", "sort_position").orderBy("sort_position")


def find_spelling_variants(staged: DataFrame) -> DataFrame:
    """Find suppliers split across dimension members by spacing, with their most common spelling."""
    frequency_order = F.struct(-F.col("count"), "supplier")
    return (
        staged.groupBy("supplier")
        .count()
        .withColumn("name_key", evaluate_once(normalize_name("supplier")))
        .filter("name_key != ''")
        .groupBy("name_key")
        .agg(
            F.count_distinct(member_key("supplier")).alias("member_count"),
            F.count("*").alias("spelling_count"),
            F.sum("count").alias("row_count"),
            F.min_by("supplier", frequency_order).alias("usual_spelling"),
        )
        .filter("member_count > 1")
    )


def _get_name_code_pairs(
    staged: DataFrame, code_columns: list[str], mask: NameMask
) -> DataFrame:
    """Return distinct pairs of normalized firm ``name`` and ``code`` (null if invalid)."""
    firms = filter_named_suppliers(
        staged.select("supplier", *code_columns).distinct(), mask
    )
    # Normalized codes contain no spaces, so a space is a safe delimiter for the composite key.
    parts = [F.concat(identifying_code(column), F.lit(" ")) for column in code_columns]
    name_codes = firms.select(
        F.col("name_key").alias("name"), F.concat(*parts).alias("code")
    )
    return materialize(name_codes.distinct(), "codes")


def cluster_supplier_names(staged: DataFrame, mask: NameMask = NameMask()) -> DataFrame:
    """Cluster names into connected components linked by shared (post code, contract) pairs.

    Each name gets its cluster's minimum name as ``cluster_key``, along with the ``cluster_size``.
    """
    name_codes = _get_name_code_pairs(
        staged, ["supplier_post_code", "contract_number"], mask
    )
    clusters = with_group_aggregates(
        materialize(
            connected_components(build_edges_by_code(name_codes)), "components"
        ),
        ["component"],
        least_name=F.min("name"),
        names=F.count("*"),
    )
    names = name_codes.select("name").distinct()
    return names.join(clusters, "name", "left").select(
        F.col("name").alias("name_key"),
        F.coalesce("least_name", "name").alias("cluster_key"),
        F.coalesce("names", F.lit(1)).alias("cluster_size"),
    )


def summarize_firm_spend(
    cleaned: DataFrame, blocklist: BlockedNames, firm_lookup: DataFrame
) -> DataFrame:
    """Aggregate spend per firm, using ``firm_lookup`` to map each ``name_key`` to a ``firm_key``.

    ``largest_name_spend`` is the firm's highest spend under any single name. ``barred_spend`` is
    the portion that the blocklists exclude from the warehouse.
    """
    per_spelling = cleaned.groupBy("supplier").agg(*payment_aggregates("clean_amount"))
    grouped = blocklist.with_outcome(per_spelling).groupBy(
        normalize_name("supplier").alias("name_key")
    )
    per_name = grouped.agg(
        F.sum("payment_count").alias("payments"),
        total("total_spend").alias("spend"),
        total(F.when(F.col("outcome") != KEPT, F.col("total_spend"))).alias("barred"),
    )
    return (
        per_name.join(firm_lookup, "name_key")
        .groupBy("firm_key")
        .agg(
            F.count("*").alias("name_count"),
            F.sum("payments").alias("payment_count"),
            total("spend").alias("total_spend"),
            F.max("spend").alias("largest_name_spend"),
            total("barred").alias("barred_spend"),
        )
    )


def find_address_links(
    staged: DataFrame, typed_names: DataFrame, mask: NameMask = NameMask()
) -> DataFrame:
    """Find names transitively linked to a blocked name by post code, with the nearest such name."""
    name_codes = _get_name_code_pairs(staged, ["supplier_post_code"], mask)
    listed_keys = typed_names.select(
        normalize_name("supplier_name").alias("name")
    ).distinct()
    blocked_names = (
        name_codes.select("name").distinct().join(listed_keys, "name", "left_semi")
    )
    return find_nearest_sources(name_codes, blocked_names).toDF(
        "name_key", "hops", "nearest_barred"
    )


def build_address_history(cleaned: DataFrame, mask: NameMask = NameMask()) -> DataFrame:
    """Return the date range and spend per firm and post code, using only rows with a valid date.

    ``change`` is ``first`` if no address started earlier, ``moved`` if all earlier addresses ended
    before this one started, and ``additional`` otherwise.
    """
    post_code = identifying_code("supplier_post_code").alias("post_code")
    join_keys = ["name_key", "first_date"]
    addresses = (
        filter_named_suppliers(
            cleaned.filter(is_valid_identifier("supplier_post_code")), mask
        )
        .withColumn("clean_date", evaluate_once("clean_date"))
        .dropna(subset="clean_date")
        .groupBy("name_key", post_code)
        .agg(
            F.min("clean_date").alias("first_date"),
            F.max("clean_date").alias("last_date"),
            *payment_aggregates("clean_amount"),
        )
    )
    addresses = materialize(addresses, "addresses")
    # Window over distinct start dates, since the number of addresses per firm is unbounded.
    date_window = Window.partitionBy("name_key").orderBy("first_date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_end_date = F.max(F.max("last_date")).over(preceding_window)
    change = (
        F.when(previous_end_date.isNull(), "first")
        .when(previous_end_date < F.col("first_date"), "moved")
        .otherwise("additional")
    )
    changes = addresses.groupBy(join_keys).agg(change.alias("change"))
    return addresses.join(changes, join_keys).select(*addresses.columns, "change")
