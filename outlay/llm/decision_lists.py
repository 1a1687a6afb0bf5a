"""Learn an ordered list of threshold rules by sequential covering.

A rule is grown on two thirds of the rows, one condition at a time by FOIL gain, and pruned on the
other third; the rows that it covers are then removed (Fürnkranz and Widmer, "Incremental Reduced
Error Pruning", 1994). Each step runs one aggregation over all labelled rows and collects only a
histogram of bounded size to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Candidate thresholds lie between log-scale bins about 4% wide, regardless of a feature's scale.
_BINS_PER_DOUBLING = 16


@dataclass(frozen=True)
class Condition:
    """A predicate that compares a statistic to a threshold using ``<=`` or ``>``."""

    statistic: str
    operator: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {self.operator} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with label counts for the rows this rule was first to cover."""

    conditions: tuple[Condition, ...]
    bad: int = 0
    good: int = 0

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions)) or "true"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that classify a row as bad. Rows that match no rule are good."""

    rules: tuple[Rule, ...] = ()

    def sql(self) -> str:
        """Build a ``CASE`` expression that returns the first matching rule's text, or null."""
        branches = "".join(f"\n  WHEN {rule} THEN '{rule}'" for rule in self.rules)
        return f"CASE{branches}\nEND" if branches else "CAST(NULL AS STRING)"

    def first_rule(self) -> Column:
        return F.expr(self.sql())


@dataclass(frozen=True)
class CoveringConfig:
    """Stopping criteria. Learning ends at the first rule with insufficient support or precision."""

    most_rules: int = 12
    most_conditions: int = 3
    min_bad_rows: int = 2
    min_precision: float = 0.8


def learn_decision_list(
    labelled_df: DataFrame,
    features: Sequence[str],
    config: CoveringConfig = CoveringConfig(),
) -> DecisionList:
    """Learn rules from non-negative ``features`` and the booleans ``bad`` and ``for_pruning``.

    The input is scanned several times per rule, so it should be materialized. Ties go to the
    feature listed first. No rules are learned unless both bad and good rows are present.
    """
    rules: list[Rule] = []
    while len(rules) < config.most_rules:
        uncovered_df = labelled_df.filter(
            DecisionList(tuple(rules)).first_rule().isNull()
        )
        conditions = _grow_rule(
            uncovered_df.filter(~F.col("for_pruning")), features, config.most_conditions
        )
        rule = _prune_rule(conditions, uncovered_df, config) if conditions else None
        if rule is None:
            break
        rules.append(rule)
    return DecisionList(tuple(rules))


def _grow_rule(
    df: DataFrame, features: Sequence[str], max_conditions: int
) -> tuple[Condition, ...]:
    conditions: tuple[Condition, ...] = ()
    while len(conditions) < max_conditions:
        histogram = _build_histogram(df.filter(str(Rule(conditions))), features)
        splits = [
            split
            for feature_index, bins in groupby(histogram, key=lambda row: row.statistic)
            for split in _score_splits(features[feature_index], list(bins))
        ]
        gain, condition, good_count = max(
            splits, key=lambda split: split[0], default=(0, None, 0)
        )
        if gain <= 0:
            break
        conditions += (condition,)
        if not good_count:
            break
    return conditions


def _build_histogram(df: DataFrame, features: Sequence[str]) -> list[Row]:
    values = F.array(*(F.col(name).cast("double") for name in features))
    histogram_df = (
        df.select("bad", F.posexplode(values).alias("statistic", "value"))
        .groupBy("statistic", F.floor(F.log2("value") * _BINS_PER_DOUBLING))
        .agg(
            F.min("value").alias("least"),
            F.max("value").alias("most"),
            F.count_if("bad").alias("bad"),
            F.count_if(~F.col("bad")).alias("good"),
        )
    )
    return sorted(histogram_df.collect(), key=lambda row: (row.statistic, row.least))


def _score_splits(
    feature: str, bins: Sequence[Row]
) -> Iterator[tuple[float, Condition, int]]:
    """Yield (FOIL gain, condition, good rows covered) for both sides of each split between bins."""
    total_bad = sum(row.bad for row in bins)
    total_good = sum(row.good for row in bins)
    bad_below = good_below = 0
    for lower_bin, upper_bin in pairwise(bins):
        bad_below = bad_below + lower_bin.bad
        good_below = good_below + lower_bin.good
        sides = (">", total_bad - bad_below, total_good - good_below), (
            "<=",
            bad_below,
            good_below,
        )
        for operator, bad_count, good_count in sides:
            if bad_count:
                gain = bad_count * math.log2(
                    bad_count
                    * (total_bad + total_good)
                    / ((bad_count + good_count) * total_bad)
                )
                yield gain, Condition(
                    feature, operator, _choose_round_threshold(lower_bin, upper_bin)
                ), good_count


def _choose_round_threshold(lower_bin: Row, upper_bin: Row) -> float:
    """Return a threshold with few significant digits in the middle half of the gap between bins."""
    midpoint = (lower_bin.most + upper_bin.least) / 2
    tolerance = (upper_bin.least - lower_bin.most) / 4
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        rounded for rounded in candidates if abs(rounded - midpoint) <= tolerance
    )


def _prune_rule(
    conditions: tuple[Condition, ...], df: DataFrame, config: CoveringConfig
) -> Rule | None:
    """Return the rule prefix that scores best on the pruning set, or None if none qualifies."""
    prefixes = [conditions[:length] for length in range(1, len(conditions) + 1)]
    matched_length = sum(F.expr(str(Rule(prefix))).cast("int") for prefix in prefixes)
    counts = (
        df.groupBy(matched_length.alias("held"), "bad", "for_pruning").count().collect()
    )

    def count_covered(prefix: tuple, is_bad: bool, pruning_only: bool = False) -> int:
        return sum(
            row["count"]
            for row in counts
            if row.held >= len(prefix)
            and row.bad == is_bad
            and row.for_pruning >= pruning_only
        )

    def score_rule(rule: Rule) -> int:
        return count_covered(rule.conditions, True, True) - count_covered(
            rule.conditions, False, True
        )

    rules = (
        Rule(prefix, count_covered(prefix, True), count_covered(prefix, False))
        for prefix in prefixes
    )
    eligible_rules = [
        rule
        for rule in rules
        if rule.bad
        >= max(config.min_bad_rows, config.min_precision * (rule.bad + rule.good))
        and score_rule(rule) >= 0
    ]
    return max(eligible_rules, key=score_rule, default=None)
