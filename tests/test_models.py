"""Test the models against held-out rows and known ground truth. All injected rows are synthetic."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from outlay import OutputFolder
from outlay.errors import DataQualityError
from outlay.models.expense_types import ExpenseTypeModel
from outlay.models.supplier_matching import match_suppliers
from outlay.operators.star import FACT_COLUMNS
from outlay.queries import auditing, inputs, modelling
from outlay.schemas import STAGING
from outlay.session import session_settings
from outlay.sources.tables import read_extracts
from tests import awkward
from tests.compare import assert_same_as_sql, sort_rows, run_sql
from tests.traffic import counted_traffic

LABEL = "nullif(lower(trim(expense_type, ' ')), '')"


def test_classifier_outperforms_description_lookup_baseline(spark, sample_dir, output):
    baseline_accuracy_sql = f"""
        WITH coded AS (
            SELECT description, {LABEL} AS kind FROM payment_extracts WHERE kind IS NOT NULL),
        lookup AS (
            SELECT description, first(kind ORDER BY uses DESC, kind) AS guess
            FROM (SELECT *, count(*) AS uses FROM coded GROUP BY ALL) GROUP BY description)
        SELECT avg((coalesce(guess, (SELECT mode(kind) FROM coded)) = {LABEL})::INT)
        FROM payment_extracts_short LEFT JOIN lookup USING (description)"""
    predictions = modelling.expense_type_classifier(spark, sample_dir, output).collect()
    correct = [
        row.predicted_type == row.recorded_type
        for row in predictions
        if row.recorded_type
    ]
    assert (
        np.mean(correct)
        > run_sql(baseline_accuracy_sql, sample_dir).fetchall()[0][0] + 0.2
    )
    reported_accuracy = OutputFolder(spark, output).notes["expense_type_accuracy"]
    assert reported_accuracy == pytest.approx(np.mean(correct))


def test_every_row_gets_a_label_seen_in_training(spark, awkward_dir):
    predictions = modelling.expense_type_classifier(spark, awkward_dir)
    expected_sql = f"""
        SELECT source_file, transaction_number, description, {LABEL} AS recorded_type
        FROM payment_extracts_short"""
    assert_same_as_sql(predictions.drop("predicted_type"), expected_sql, awkward_dir)
    train_labels = set(
        run_sql(f"SELECT {LABEL} FROM payment_extracts", awkward_dir).fetchall()
    )
    assert set(sort_rows(predictions.select("predicted_type"))) <= train_labels - {
        (None,)
    }


def test_recorded_label_does_not_leak_into_prediction(spark, sample_dir):
    train_df, test_df = read_extracts(spark, sample_dir)
    model = ExpenseTypeModel.train(train_df)
    without_labels = model.predict(test_df.drop("expense_type"))
    assert sort_rows(model.predict(test_df).drop("expense_type")) == sort_rows(
        without_labels
    )


def test_save_and_load_preserve_predictions(spark, awkward_dir, output):
    train_df, test_df = read_extracts(spark, awkward_dir)
    model = ExpenseTypeModel.train(train_df)
    model.save(output)
    assert sort_rows(
        ExpenseTypeModel.load(spark, output).predict(test_df)
    ) == sort_rows(model.predict(test_df))


def test_digits_and_word_order_outweigh_supplier_majority_class(spark):
    descriptions = [
        *(f"Code {100 + number}" for number in range(4)),
        "hire of van",
        "van of hire",
    ]
    labelled_rows = [
        {
            "description": description,
            "expense_type": f"type {number}",
            "supplier": "Elm",
        }
        for number, description in enumerate(descriptions)
        for _ in range(200 if number == 0 else 20)
    ]
    df = spark.createDataFrame(labelled_rows, STAGING)
    predictions = ExpenseTypeModel.train(df).predict(df)
    assert predictions.filter("predicted_type != expense_type").isEmpty()


@pytest.fixture
def wordy_lines(spark):
    """Return 2,000 descriptions, each with a unique ID and three words common to all 50 types."""
    return spark.range(2000, numPartitions=2).select(
        F.format_string("monthly fee, order %d", "id").alias("description"),
        F.format_string("type %d", F.col("id") % 50).alias("expense_type"),
        F.lit("Elm").alias("supplier"),
    )


def test_common_words_do_not_shuffle_a_row_per_description_and_type(spark, wordy_lines):
    model = ExpenseTypeModel.train(wordy_lines)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with counted_traffic(spark) as metrics:
            predictions = model.predict(wordy_lines).collect()
    assert sum(row.predicted_type == row.expense_type for row in predictions) == 2000
    assert 0 < metrics["rows_shuffled"] < 2000 * 25


def test_training_shuffles_feature_counts_once(spark, wordy_lines):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with counted_traffic(spark) as metrics:
            model = ExpenseTypeModel.train(wordy_lines)
    assert 0 < metrics["rows_shuffled"] < 1.5 * model.lifts.count()


@pytest.mark.parametrize("most_broadcast", [0, 2000])
def test_predictions_do_not_depend_on_broadcast_limit(
    spark, sample_dir, most_broadcast
):
    train_df, test_df = read_extracts(spark, sample_dir)
    model = ExpenseTypeModel.train(train_df)
    assert sort_rows(model.predict(test_df, most_broadcast)) == sort_rows(
        model.predict(test_df)
    )


def test_training_requires_at_least_one_labelled_row(spark):
    df = spark.createDataFrame(
        [{"expense_type": " "}, {"expense_type": "Rent "}], STAGING
    )
    predictions = ExpenseTypeModel.train(df).predict(df)
    assert sort_rows(predictions.select("predicted_type")) == [("rent",), ("rent",)]
    with pytest.raises(DataQualityError):
        ExpenseTypeModel.train(df.filter("expense_type = ' '"))


def make_warehouse(folder, facts):
    """Write a test warehouse from (month, supplier key, type key, area key, pounds) tuples."""
    date_rows = {
        month: awkward.make_dim_date_row(date(2014, month, 1)) for month in range(1, 13)
    }
    rows = [
        dict(
            zip(
                FACT_COLUMNS,
                (date_rows[month]["date_key"], *keys, Decimal(f"{pounds:.2f}")),
            )
        )
        for month, *keys, pounds in facts
    ]
    types = [
        {"expense_type_key": key, "expense_type": f"Type {key}"} for key in range(5)
    ]
    tables = {
        "fact_invoice": rows,
        "dim_date": list(date_rows.values()),
        "dim_expense_type": types,
    }
    return awkward.write_tables(folder, tables)


def test_backtest_excludes_holdout_months_from_training(spark, tmp_path):
    linear_trend = [(month, 1, 1, 1, 10 * month) for month in range(1, 9)]
    step_change = [(month, 1, 2, 1, 10 if month <= 5 else 70) for month in range(1, 9)]
    data_dir = make_warehouse(tmp_path, [*linear_trend, *step_change, (8, 1, 3, 1, 5)])
    assert sort_rows(modelling.spend_forecast_backtest(spark, data_dir)) == [
        ("Type 1", 210, 210, 0, 40),
        ("Type 2", 210, 30, 60, 60),
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_suppliers_are_assigned_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    segmented = modelling.supplier_segments(spark, data_dir)
    activity_sql = """
        SELECT supplier_key, count(*) AS payment_count, sum(amount) AS total_spend,
            count(DISTINCT (cal_year, cal_month)) AS active_months
        FROM fact_invoice JOIN dim_date USING (date_key)
        WHERE amount > 0 AND supplier_key IS NOT NULL GROUP BY supplier_key"""
    assert_same_as_sql(segmented.drop("segment"), activity_sql, data_dir)

    _, counts, totals, months, segments = np.array(segmented.collect(), dtype=float).T
    features = np.column_stack([np.log(counts), np.log(totals / counts), months])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(1, 6)]
    )
    nearest_segments = (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1) + 1
    )
    assert np.mean(nearest_segments == segments) >= 0.95


@pytest.mark.parametrize("profiles", [0, 1, 3, 5, 6])
def test_one_segment_per_distinct_profile_up_to_segment_limit(
    spark, tmp_path, profiles
):
    facts = [
        (1, 9 * profile + n, 1, 1, 10**profile)
        for profile in range(profiles)
        for n in range(9)
    ]
    rows = modelling.supplier_segments(spark, make_warehouse(tmp_path, facts)).collect()
    assert len({(row.total_spend, row.segment) for row in rows}) == profiles
    assert {row.segment for row in rows} == set(range(1, min(profiles, 5) + 1))


def test_injected_anomalies_rank_highest_with_correct_reasons(spark, tmp_path):
    rng = random.Random(10)

    def baseline_amount(supplier, month):
        return 20 * 3 ** (supplier % 5) * (1 + supplier / 10) * (8 if month == 3 else 1)

    facts = [
        (
            month,
            key,
            key % 5,
            key % 4,
            baseline_amount(key, month) * rng.uniform(0.8, 1.2),
        )
        for key in range(40)
        for month in [*range(1, 13)] * 20
    ]
    facts += [
        (6, 0, 0, 0, baseline_amount(0, 6) * 100),
        (6, 1, 1, 2, baseline_amount(1, 6)),
    ]
    scored = modelling.payment_anomaly_model(spark, make_warehouse(tmp_path, facts))
    first, second, third = scored.head(3)
    assert (first.supplier_key, first.amount, first.main_reason) == (0, 2000, "amount")
    assert first.usual_amount == pytest.approx(baseline_amount(0, 6), rel=0.1)
    assert (second.supplier_key, second.expense_area_key) == (1, 2)
    assert second.main_reason == "expense_area"
    assert third.anomaly_score < second.anomaly_score


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_payments_are_scored_once_and_sorted_by_descending_score(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    scored = modelling.payment_anomaly_model(spark, data_dir)
    assert sort_rows(scored.select(*FACT_COLUMNS)) == sort_rows(
        inputs.warehouse(spark, data_dir).facts
    )
    scores = [row.anomaly_score for row in scored.collect()]
    assert all(map(math.isfinite, scores))
    assert scores == sorted(scores, reverse=True)


def make_supplier_variants():
    """Return rows for 400 firms with three spellings each, and a spelling-to-canonical-name map."""
    rng = random.Random(11)
    rows, canonical_names = [], {}
    for firm in range(400):
        stem = "".join(rng.choices("BDFGKLMNPRSTAEIOU", k=9))
        trade = rng.choice(["COACHES", "STAFFING", "PAPERS"])
        shared_fields = {
            "supplier_post_code": f"XB{firm // 2} 1AA",
            "contract_number": f"K{firm}" if firm < 280 else "N/A",
            "expense_type": trade,
        }
        spellings = [f"{stem} {trade} LTD"] * rng.randint(3, 9)
        spellings += [f"{stem} {trade} LIMITED", f"{stem[:3]}{stem[4:]} {trade} LTD"]
        rows += [{"supplier": spelling, **shared_fields} for spelling in spellings]
        canonical_names |= dict.fromkeys(spellings, spellings[0])
    return rows, canonical_names


def test_master_list_resolves_name_variants_even_without_contracts(spark):
    rows, canonical_names = make_supplier_variants()
    matches = match_suppliers(spark.createDataFrame(rows, STAGING))
    masters = defaultdict(set)
    for row in matches.master_list.collect():
        masters[canonical_names[row.supplier_name]].add(row.master_name)
    resolved = Counter(
        names == {canonical_name} for canonical_name, names in masters.items()
    )
    assert resolved[True] >= 392
    assert matches.quality["precision"] > 0.95 and matches.quality["recall"] > 0.95


def test_name_variants_match_across_multiple_contracts(spark):
    def make_payments(supplier, contract, post_code, count=1):
        row = {"contract_number": contract, "supplier_post_code": post_code}
        return [row | {"supplier": supplier, "expense_type": "PAPERS"}] * count

    rows = [
        *make_payments("QUAYWICK PAPERS LTD", "Z1", "XZ1 1AA", 9),
        *make_payments("QUAYWICK PAPERS LTD", "Z2", "XZ2 2BB", 3),
        *make_payments("QUAYWICK PAPERS LTD.", "Z3", "XZ1 1AA"),
        *make_payments("QUAYWIK PAPERS LTD", "Z2", None),
        *make_payments("QUAYWICK PAPERS LIMITED", None, "XZ2 2BB"),
    ]
    matches = match_suppliers(
        spark.createDataFrame(make_supplier_variants()[0] + rows, STAGING)
    )
    masters = matches.master_list.filter("name_key LIKE 'quay%'").select("master_name")
    assert sort_rows(masters) == [("QUAYWICK PAPERS LTD",)] * 4


def test_master_list_links_renamed_suppliers_transitively(spark):
    contracts = {"Elm": "111", "Oak": "122", "Yew": "2333", "Fir": "4"}
    rows = [
        {
            "supplier": name,
            "supplier_post_code": "XB1 1AA",
            "contract_number": f"K{contract}",
        }
        for name, contract_ids in contracts.items()
        for contract in contract_ids
    ]
    master_list = match_suppliers(spark.createDataFrame(rows, STAGING)).master_list
    masters = dict(master_list.select("supplier_name", "master_name").collect())
    assert masters == {"Elm": "Yew", "Oak": "Yew", "Yew": "Yew", "Fir": "Fir"}


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
def test_master_list_contains_each_name_once(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    master_list = modelling.supplier_match_model(spark, data_dir)
    names = auditing.supplier_identity_clusters(spark, data_dir).select("name_key")
    assert sort_rows(master_list.select("name_key")) == sort_rows(names)
    masters = master_list.filter(F.col("name_key") == F.col("master_key"))
    assert sort_rows(masters.select("name_key", "firm_names")) == sort_rows(
        master_list.groupBy("master_key").count()
    )
