"""Entity resolution on supplier names, producing a supplier master list.

There is no labelled data, but a firm keeps its contract numbers however its name is spelled, so
contracts provide weak labels. Two names that share any contract are a match, and two with contracts
but none in common are treated as negative examples. A logistic regression trained on spelling, post
code and purchase features then classifies every pair that shares no contract. Name similarity
cannot detect a renamed firm, so names that ever shared a contract at the same post code are linked
as well.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.errors import DataQualityError
from outlay.functions.names import identifying_code, trimmed_key
from outlay.operators.cleaning import NameMask, filter_named_suppliers
from outlay.operators.graph import connected_components, build_edges_by_code
from outlay.operators.ranking import number_rows
from outlay.operators.similarity import MAX_EDITS, fuzzy_self_join
from outlay.operators.skew import with_group_aggregates
from outlay.operators.staging import union_all
from outlay.session import run_concurrently
from outlay.sources.scratch import materialize

log = logging.getLogger(__name__)

# One in this many labelled pairs is held out of training to evaluate the model.
_HOLD_OUT_ONE_IN = 5
_MAX_ITERATIONS = 300
_COMPARED_ATTRIBUTES = ("post_code", "contract", "purchase")


@dataclass(frozen=True)
class SupplierMatches:
    """The master list, the classified candidate pairs, and the model's holdout metrics."""

    master_list: DataFrame
    pairs: DataFrame
    quality: dict[str, float | None]


def match_suppliers(
    staged: DataFrame, threshold: float = 0.8, mask: NameMask = NameMask()
) -> SupplierMatches:
    """Cluster normalized supplier names into firms, each labelled with its most frequent name.

    The threshold is high because a false merge hides more than a missed misspelling does.
    """
    value_counts = materialize(_count_attribute_values(staged, mask), "trait-uses")
    profiles = materialize(_build_name_profiles(value_counts), "profiles")
    pairs, metrics = _classify_pairs(
        materialize(_build_pair_features(profiles, value_counts), "pairs"), threshold
    )
    accounts = value_counts.filter("trait = 'account'").selectExpr(
        "name", "value AS code"
    )
    edges = (
        pairs.filter("matched")
        .select("name", "other")
        .unionByName(build_edges_by_code(accounts))
    )
    components = connected_components(edges)
    members = profiles.join(components, "name", "left")
    members = members.withColumn("firm", F.coalesce("component", "name"))
    master_list = with_group_aggregates(
        materialize(members, "firms"),
        ["firm"],
        master=_most_frequent_name(),
        firm_names=F.count("*"),
    ).selectExpr(
        "name AS name_key",
        "spelling AS supplier_name",
        "lines AS line_count",
        "master.name AS master_key",
        "master.spelling AS master_name",
        "firm_names",
    )
    return SupplierMatches(master_list, pairs, metrics)


def _count_attribute_values(staged: DataFrame, mask: NameMask) -> DataFrame:
    """Count ``lines`` per normalized ``name``, attribute (``trait``) and ``value``.

    The ``account`` attribute combines a post code with a contract number.
    """
    grouped = staged.groupBy(
        "supplier", "supplier_post_code", "contract_number", "expense_type"
    )
    attributes = filter_named_suppliers(grouped.count(), mask).select(
        F.col("name_key").alias("name"),
        "count",
        F.trim("supplier").alias("spelling"),
        identifying_code("supplier_post_code").alias("post_code"),
        identifying_code("contract_number").alias("contract"),
        trimmed_key("expense_type").alias("purchase"),
    )
    return (
        attributes.withColumn("account", F.concat("post_code", F.lit(" "), "contract"))
        .unpivot(
            ["name", "count"],
            ["spelling", *_COMPARED_ATTRIBUTES, "account"],
            "trait",
            "value",
        )
        .filter("value != ''")
        .groupBy("name", "trait", "value")
        .agg(F.sum("count").alias("lines"))
    )


def _when_attribute(attribute: str, value: Column) -> Column:
    return F.when(F.col("trait") == attribute, value)


def _line_counts_by_attribute() -> list[Column]:
    """Return a line count aggregate for each compared attribute, null if no line has it."""
    return [
        F.sum(_when_attribute(attr, F.col("lines"))).alias(attr)
        for attr in _COMPARED_ATTRIBUTES
    ]


def _build_name_profiles(value_counts: DataFrame) -> DataFrame:
    """Compute each name's line count, most frequent spelling and line count per attribute."""
    frequency_desc = F.struct(-F.col("lines"), "value")
    return value_counts.groupBy("name").agg(
        F.sum(_when_attribute("spelling", F.col("lines"))).alias("lines"),
        F.min(_when_attribute("spelling", frequency_desc))["value"].alias("spelling"),
        *_line_counts_by_attribute(),
    )


def _most_frequent_name() -> Column:
    return F.min(F.struct(-F.col("lines"), "name", "spelling"))


def _first_word(column: str) -> Column:
    return F.regexp_substr(F.lower(column), F.lit(r"[\p{L}\p{N}]+"))


def _generate_candidate_pairs(
    profiles: DataFrame, value_counts: DataFrame
) -> DataFrame:
    """Return all name pairs within an edit distance of two, plus the pairs found by blocking."""
    fuzzy_pairs, blocking_pairs = run_concurrently(
        profiles.sparkSession,
        lambda: fuzzy_self_join(profiles.select("name")).selectExpr(
            "text AS name", "target AS other"
        ),
        lambda: _generate_blocking_pairs(profiles, value_counts),
    )
    pairs = union_all([fuzzy_pairs, blocking_pairs]).filter("name != other")
    return pairs.select(
        F.least("name", "other").alias("name"),
        F.greatest("name", "other").alias("other"),
    ).distinct()


def _generate_blocking_pairs(profiles: DataFrame, value_counts: DataFrame) -> DataFrame:
    """Within each block, pair every name with the most frequent name and the next alphabetically.

    Blocking keys are any post code a name has used, its first word, and the two combined. The most
    frequent name is the likeliest original; sorted neighbours link the variants of other firms.
    """
    first_word = _first_word("spelling")
    post_codes = value_counts.filter("trait = 'post_code'").select("name", "value")
    blocking_keys = F.array(
        "value", first_word, F.concat("value", F.lit(" "), first_word)
    )
    members = (
        profiles.join(post_codes, "name", "left")
        .select(
            "name",
            "lines",
            "spelling",
            F.posexplode(blocking_keys).alias("kind", "block"),
        )
        .dropna()
        .distinct()
    )
    entries = members.withColumn("entry", F.struct("kind", "block", "name"))
    entries = number_rows(entries, "entry", "place")
    top_name_pairs = with_group_aggregates(
        entries, ["kind", "block"], other=_most_frequent_name()["name"]
    )
    next_entries = entries.selectExpr(
        "kind", "block", "place - 1 AS place", "name AS other"
    )
    neighbour_pairs = entries.join(next_entries, ["kind", "block", "place"])
    return union_all(
        pairs.select("name", "other") for pairs in (top_name_pairs, neighbour_pairs)
    )


def _build_pair_features(profiles: DataFrame, value_counts: DataFrame) -> DataFrame:
    """Build candidate pairs with features (``evidence``), and a ``label`` if both have a contract.

    Attribute overlap is measured over all lines: the share of the rarer name's lines whose value
    the more frequent name has also used. Joining from the rarer name avoids fanning out a frequent
    name's many values across its many pairs.
    """
    profile = F.struct("lines", "name", "spelling", *_COMPARED_ATTRIBUTES)
    pairs = (
        _generate_candidate_pairs(profiles, value_counts)
        .join(profiles.select("name", profile.alias("a")), "name")
        .join(
            profiles.select(F.col("name").alias("other"), profile.alias("b")), "other"
        )
        .select(F.least("a", "b").alias("rare"), F.greatest("a", "b").alias("busy"))
        .selectExpr("rare.name AS name", "busy.name AS other", "rare", "busy")
    )
    pairs = materialize(pairs, "candidates")
    compared_values = value_counts.filter(F.col("trait").isin(*_COMPARED_ATTRIBUTES))
    overlap_counts = (
        pairs.select("name", "other")
        .join(compared_values, "name")
        .join(
            compared_values.withColumnRenamed("name", "other"),
            ["other", "trait", "value"],
            "left_semi",
        )
        .groupBy("name", "other")
        .agg(*_line_counts_by_attribute())
    )

    def overlap_ratio(attribute: str) -> Column:
        ratio = F.zeroifnull(attribute) / F.col(f"rare.{attribute}")
        return F.when(F.isnotnull(f"busy.{attribute}"), ratio)

    edit_distance = F.levenshtein("name", "other")
    lengths = (F.length("name"), F.length("other"))
    features = [
        edit_distance / F.greatest(*lengths),
        edit_distance <= MAX_EDITS,
        (edit_distance - F.abs(lengths[0] - lengths[1])) / F.least(*lengths),
        _first_word("rare.spelling") == _first_word("busy.spelling"),
        overlap_ratio("post_code"),
        overlap_ratio("post_code") == 0,
        overlap_ratio("purchase"),
        F.log("rare.lines"),
    ]
    return pairs.join(overlap_counts, ["name", "other"], "left").select(
        "name",
        "other",
        F.array(*(F.zeroifnull(feature.cast("double")) for feature in features)).alias(
            "evidence"
        ),
        (overlap_ratio("contract") > 0).cast("double").alias("label"),
    )


def _classify_pairs(
    pairs: DataFrame, threshold: float
) -> tuple[DataFrame, dict[str, float | None]]:
    """Score ``match_probability``; set ``matched`` if it meets the threshold or contracts overlap."""
    is_holdout = F.pmod(F.xxhash64("name", "other"), F.lit(_HOLD_OUT_ONE_IN)) == 0
    training = pairs.filter(F.isnotnull("label") & ~is_holdout)
    if training.select("label").distinct().count() == 2:
        examples = training.select(
            "label", array_to_vector(F.col("evidence")).alias("features")
        )
        # Skip standardization so regularization stops a rare feature from fitting a noisy label.
        estimator = LogisticRegression(regParam=0.0005, standardization=False, tol=1e-5)
        model = estimator.setMaxIter(_MAX_ITERATIONS).fit(examples)
        if model.summary.totalIterations >= _MAX_ITERATIONS:
            raise DataQualityError(
                f"The match model has not converged in {_MAX_ITERATIONS} steps"
            )
        weights = model.coefficients.toArray().tolist()
        terms = (
            F.col("evidence")[index] * weight for index, weight in enumerate(weights)
        )
        probability = 1 / (1 + F.exp(-sum(terms, model.intercept)))
    else:
        log.warning(
            "Too few contracts to learn from; names are matched by contract alone"
        )
        probability = F.lit(None).cast("double")

    actual = F.col("label") == 1
    predicted = probability >= threshold
    true_positives = F.count_if(actual & predicted)
    metrics = pairs.filter(F.isnotnull("label") & is_holdout).agg(
        F.count("*").alias("held_out_pairs"),
        F.try_divide(true_positives, F.count_if(predicted)).alias("precision"),
        F.try_divide(true_positives, F.count_if(actual)).alias("recall"),
    )
    classified = pairs.select(
        "name",
        "other",
        probability.alias("match_probability"),
        F.coalesce(actual | predicted, F.lit(False)).alias("matched"),
    )
    return classified, metrics.first().asDict()
