"""Queries that train and apply models on the payment data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from outlay.models import anomalies, forecast, segments
from outlay.models.expense_types import (
    ExpenseTypeModel,
    compute_accuracy,
    recorded_type,
)
from outlay.models.supplier_matching import match_suppliers
from outlay.queries import inputs
from outlay.sources.output import new_load
from outlay.sources.tables import read_table, spread

log = logging.getLogger(__name__)


def expense_type_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the full-layout extracts and predict expense types for the short-layout extracts.

    Returns one row per short-layout line with its recorded and predicted type, for filling missing
    values and reviewing mismatches. Accuracy is logged and saved in the load's notes.
    """
    model = ExpenseTypeModel.train(read_table(spark, data_dir, "payment_extracts"))
    short_layout_df = spread(read_table(spark, data_dir, "payment_extracts_short"))
    predictions_df = model.predict(short_layout_df).select(
        "source_file",
        "transaction_number",
        "description",
        recorded_type().alias("recorded_type"),
        "predicted_type",
    )
    with new_load(spark, inputs.resolve_output_folder(spark, output)) as load:
        predictions_df = load.replace("proposed_expense_types", predictions_df)
        load.notes["expense_type_accuracy"] = compute_accuracy(predictions_df)
    log.info("Accuracy on the coded lines: %s", load.notes["expense_type_accuracy"])
    return predictions_df


def supplier_match_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train an entity resolution model on supplier names and write the supplier master list.

    Returns one row per normalized name with its master name. The scored pairs are also written,
    and precision and recall on held-out pairs are saved in the load's notes.
    """
    matches = match_suppliers(inputs.read_staged(spark, data_dir))
    log.info("Match quality on held-out pairs: %s", matches.quality)
    with new_load(spark, inputs.resolve_output_folder(spark, output)) as load:
        load.notes["supplier_match_quality"] = matches.quality
        load.replace("supplier_match_pairs", matches.pairs)
        return load.replace("supplier_master", matches.master_list)


def supplier_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster suppliers into five segments by payment frequency, amount and consistency.

    Returns one row per supplier key with a dated, positive payment, to distinguish one-off vendors
    from strategic partners. Segment 1 has the lowest payment frequency.
    """
    return segments.segment_suppliers(inputs.warehouse(spark, data_dir))


def spend_forecast(
    spark: SparkSession, data_dir: str, *, months_ahead: int = 3
) -> DataFrame:
    """Forecast monthly spend per expense type, three months ahead by default.

    Returns one row per type and forecast month, as a budgeting baseline. The trend is a linear
    least-squares fit that treats months without spend as zero.
    """
    return forecast.spend_forecast(inputs.warehouse(spark, data_dir), months_ahead)


def spend_forecast_backtest(
    spark: SparkSession, data_dir: str, *, months_held_out: int = 3
) -> DataFrame:
    """Backtest the forecast on a holdout period, the last three months by default.

    Returns one row per type with facts before the holdout. If ``trend_error`` exceeds
    ``flat_error``, the monthly average was a better predictor than the trend.
    """
    return forecast.backtest_forecast(
        inputs.warehouse(spark, data_dir), months_held_out
    )


def payment_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's anomaly score relative to its supplier, type, area and season.

    Returns one row per fact, most anomalous first, with the expected amount and the main reason
    for its score.
    """
    return anomalies.score_payments(inputs.warehouse(spark, data_dir))
