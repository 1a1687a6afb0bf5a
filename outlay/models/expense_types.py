"""Expense type classification for payment lines, to impute missing types and detect miscoding.

Three kinds of feature are combined, as in naive Bayes: the line's exact description, each word or
number in it, and its supplier. The model is a table of lifts: what each feature adds to the log
odds of each type. It is joined to the lines, so no feature pruning or hashing is needed.

A frequent word has a lift for nearly every type, which would bloat each shuffled row. The lifts of
the most frequent features are therefore broadcast, and log odds are summed after the last shuffle.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.errors import DataQualityError
from outlay.functions.names import normalize_name, trimmed_key
from outlay.operators.skew import build_lookup_table, with_group_aggregates
from outlay.sources.scratch import materialize, materialize_with_count

# Pseudo-counts that smooth each kind of feature towards the overall type distribution.
_PRIOR_LINES = {"description": 2.0, "word": 20.0, "supplier": 0.5}
# About 50 MB per Python worker. Lifts of features that do not fit are shuffled through the joins.
MAX_BROADCAST_LIFTS = 4_000_000
_LIFTS_PER_BATCH = 250_000


def recorded_type() -> Column:
    """Return the line's recorded expense type, trimmed and case-normalized, or null if missing."""
    return F.nullif(trimmed_key("expense_type"), F.lit(""))


def _build_feature(kind: str, value: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), value.alias("clue"))


def _description_features() -> Column:
    description = F.col("description")
    words = F.regexp_extract_all(F.lower(description), F.lit(r"\p{L}+|\p{N}+"), 0)
    features = F.transform(
        F.array_distinct(words), lambda word: _build_feature("word", word)
    )
    return F.coalesce(
        F.array_append(features, _build_feature("description", description)), F.array()
    )


def _supplier_feature() -> Column:
    return _build_feature("supplier", normalize_name("supplier"))


@dataclass(frozen=True)
class ExpenseTypeModel:
    """An expense type classifier stored as one row per feature (``kind``, ``clue``) and ``type``.

    Each row holds the type's log ``prior`` and the feature's ``lift``. The kind ``any`` is a
    constant feature that is present on every line and has zero lift.
    """

    lifts: DataFrame

    @classmethod
    def train(cls, lines: DataFrame) -> "ExpenseTypeModel":
        """Train on all staged lines that have a recorded type."""
        extra_features = F.array(_supplier_feature(), _build_feature("any", F.lit("")))
        features = F.inline(F.concat(_description_features(), extra_features))
        counts = lines.select(recorded_type().alias("type"), features).dropna()
        counts, num_rows = materialize_with_count(
            counts.groupBy(counts.columns).count(), "clues"
        )
        if not num_rows:
            raise DataQualityError("No line has an expense type to learn from")
        types = with_group_aggregates(
            counts.filter("kind = 'any'"), [], lines=F.sum("count")
        )
        shares = types.select("type", (F.col("count") / F.col("lines")).alias("share"))
        smoothing = F.map_from_arrays(
            F.lit([*_PRIOR_LINES]), F.lit([*_PRIOR_LINES.values()])
        )
        lift = F.log1p(
            F.col("count") / (F.try_element_at(smoothing, "kind") * F.col("share"))
        )
        lifts = counts.join(F.broadcast(shares), "type").select(
            "kind",
            "clue",
            "type",
            F.log("share").alias("prior"),
            F.zeroifnull(lift).alias("lift"),
        )
        return cls(materialize(lifts, "lifts"))

    def save(self, path: str) -> None:
        """Write the model to a new Parquet directory, so later months need no retraining."""
        self.lifts.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ExpenseTypeModel":
        """Load a model written by ``save``."""
        return cls(spark.read.parquet(path))

    def predict(
        self, lines: DataFrame, max_broadcast: int = MAX_BROADCAST_LIFTS
    ) -> DataFrame:
        """Add a ``predicted_type`` to each line, without using its recorded expense type.

        At most ``max_broadcast`` lifts are broadcast. The limit does not affect predictions.
        """
        # One row per known type; the row position is the type's label index.
        types = (
            self.lifts.filter("kind = 'any'")
            .select("type", "prior")
            .toArrow()
            .sort_by("type")
        )
        descriptions = lines.select("description").distinct()
        text_features = descriptions.select(
            F.md5("description").alias("wording"), F.inline(_description_features())
        )
        supplier_features = lines.select(F.inline(F.array(_supplier_feature())))
        features = self._known(
            text_features.drop("wording").unionByName(supplier_features), types
        )

        is_frequent = _is_frequent_feature(features, max_broadcast)
        payload = (
            F.when(~is_frequent, F.col(name)).alias(name) for name in ("types", "lifts")
        )
        evidence = features.select(
            "kind", "clue", F.struct("clue_id", *payload).alias("evidence")
        )
        supplier_lookup = evidence.filter("kind = 'supplier'").select(
            F.col("clue").alias("name_key"), F.array("evidence").alias("by_habit")
        )
        description_lookup = build_lookup_table(
            text_features.join(evidence, ["kind", "clue"]),
            ["wording"],
            F.collect_list("evidence").alias("by_wording"),
        )
        joined = lines.join(
            supplier_lookup, normalize_name("supplier") == F.col("name_key"), "left"
        ).join(description_lookup, F.md5("description") == F.col("wording"), "left")
        frequent_features = features.filter(is_frequent).select(
            "clue_id", "types", "lifts"
        )
        line_features = F.flatten(F.array_compact(F.array("by_habit", "by_wording")))
        prediction = _predict_type(line_features, types, frequent_features)
        return joined.select(*lines.columns, prediction.alias("predicted_type"))

    def _known(self, features: DataFrame, types: pa.Table) -> DataFrame:
        """Return one row per known feature with its frequency (``uses``) and ``lifts`` by type."""
        type_indices = self.lifts.sparkSession.createDataFrame(
            pa.table(
                {"type": types["type"], "number": np.arange(len(types), dtype=np.int32)}
            )
        )
        feature_counts = features.groupBy("kind", "clue").agg(
            F.count("*").alias("uses")
        )
        known_features = (
            self.lifts.join(F.broadcast(type_indices), "type")
            .join(feature_counts, ["kind", "clue"])
            .groupBy(feature_counts.columns)
            .agg(
                F.sort_array(F.collect_list(F.struct("number", "lift"))).alias(
                    "entries"
                )
            )
            .select(
                *feature_counts.columns,
                F.monotonically_increasing_id().alias("clue_id"),
                F.col("entries.number").alias("types"),
                F.col("entries.lift").alias("lifts"),
            )
        )
        # Materialize so that the non-deterministic ids stay stable.
        return materialize(known_features, "known-clues")


def _is_frequent_feature(features: DataFrame, lift_budget: int) -> Column:
    """Build a filter for the most frequent features, with at most ``lift_budget`` lifts in all."""
    is_candidate = (F.col("uses") > 1) & (F.size("lifts") > 1)
    # Safe to collect: one row per distinct frequency, so under sqrt(2n) rows for n total uses.
    histogram = (
        features.filter(is_candidate)
        .groupBy("uses")
        .agg(F.sum(F.size("lifts")))
        .collect()
    )
    for frequency, num_lifts in sorted(histogram, reverse=True):
        lift_budget -= num_lifts
        if lift_budget < 0:
            return is_candidate & (F.col("uses") > frequency)
    return is_candidate


def _predict_type(
    line_features: Column, types: pa.Table, frequent_features: DataFrame
) -> Column:
    """Return the type with the highest log odds for a line's features, breaking ties by name.

    Features with null lifts are looked up in a broadcast copy of ``frequent_features``.
    """
    broadcast_model = frequent_features.sparkSession.sparkContext.broadcast(
        (types, frequent_features.toArrow().sort_by("clue_id").combine_chunks())
    )

    # Nested so that it is pickled by value and executors do not need this package installed.
    @F.arrow_udf("string")
    def predict_batch(lines: pa.Array) -> pa.Array:
        known_types, lift_lookup = broadcast_model.value
        priors = known_types["prior"].to_numpy()
        frequent_ids = lift_lookup["clue_id"].to_numpy()
        num_features = lines.value_lengths().to_numpy()
        batch_ids = np.cumsum(num_features + 1) * len(priors) // _LIFTS_PER_BATCH
        predictions = np.empty(len(lines), np.int64)
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(lines)]
        ):
            features = pa.Table.from_struct_array(lines[start:end].flatten())
            row_offsets = np.repeat(
                np.arange(end - start) * len(priors), num_features[start:end]
            )
            is_frequent = features["lifts"].is_null().to_numpy()
            indices = np.searchsorted(
                frequent_ids, features["clue_id"].to_numpy()[is_frequent]
            )
            scores = np.tile(priors, end - start)
            sources = (features, row_offsets), (
                lift_lookup.take(indices),
                row_offsets[is_frequent],
            )
            for source, offsets in sources:
                lengths = pc.list_value_length(source["types"]).fill_null(0).to_numpy()
                bins = (
                    np.repeat(offsets, lengths)
                    + pc.list_flatten(source["types"]).to_numpy()
                )
                scores += np.bincount(
                    bins, pc.list_flatten(source["lifts"]).to_numpy(), len(scores)
                )
            predictions[start:end] = (
                scores.reshape(end - start, -1).round(9).argmax(axis=1)
            )
        return known_types["type"].combine_chunks().take(predictions)

    return predict_batch(line_features)


def compute_accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of labelled lines whose ``predicted_type`` matches ``recorded_type``."""
    is_correct = F.col("recorded_type") == F.col("predicted_type")
    return predictions.agg(F.avg(is_correct.cast("double"))).first()[0]
