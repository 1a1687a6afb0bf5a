"""Test the standard reports and their row order against hand-computed results for 12 payments."""

import csv
from decimal import Decimal
from pathlib import Path

import pytest

from outlay import Blocklists, StarSchema, load_and_report
from outlay.operators.series import filter_above_average
from outlay.reports import dashboard, expenses, suppliers
from outlay.schemas import STAGING
from tests.compare import collect_rows

PAYMENTS = [
    ("03-07-2015", "Alder", "Grants", "North", "500"),
    ("10-07-2015", "Birch", "IT", "South", "300"),
    ("11-07-2015", "Cedar", "Travel", "East", "100"),
    ("12-07-2015", "Dogwood", "Travel", "East", "100"),
    ("04-08-2015", "Alder", "Grants", "East", "400"),
    ("05-08-2015", "birch ", "IT", "North", "250"),
    ("06-08-2015", "Cedar", "Travel", "South", "50"),
    ("01-09-2015", "Birch", "IT", "South", "600"),
    ("02-09-2015", "Cedar", "Travel", "North", "80"),
    ("03-09-2015", "Alder", "Grants", "East", "-100"),
    ("05-01-2016", "Alder", "Grants", "North", "40"),
    (None, "Dogwood", "Travel", "East", "200"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    columns = ("date_of_payment", "supplier", "expense_type", "expense_area", "amount")
    rows = [dict(zip(columns, payment), source_file="all.csv") for payment in PAYMENTS]
    output = str(tmp_path_factory.mktemp("reports"))
    return load_and_report(spark.createDataFrame(rows, STAGING), Blocklists(), output)


@pytest.fixture(scope="module")
def star(folder):
    return StarSchema(folder.table)


def read_exported_report(folder, report_name):
    files = sorted(Path(folder.folders(report_name)[0]).glob("*.csv"))
    lines = [line for file in files for line in file.read_text().splitlines()[1:]]
    return [" ".join(record) for record in csv.reader(lines)]


def test_top_suppliers_overall_includes_undated_payments(folder):
    assert read_exported_report(folder, "top_suppliers_overall") == [
        "Birch 1150.00",
        "Alder 840.00",
        "Dogwood 300.00",
    ]


def test_top_suppliers_overall_breaks_ties_by_name(star):
    july_df = suppliers.top_suppliers_overall(star.between(201507, 201507))
    assert collect_rows(july_df) == [("Alder", 500), ("Birch", 300), ("Cedar", 100)]


def test_top_suppliers_monthly_keeps_ties_and_sorts_months_by_name(folder):
    assert read_exported_report(folder, "top_suppliers_monthly") == [
        "2015 August Alder 400.00 1",
        "2015 August Birch 250.00 2",
        "2015 August Cedar 50.00 3",
        "2015 July Alder 500.00 1",
        "2015 July Birch 300.00 2",
        "2015 July Cedar 100.00 3",
        "2015 July Dogwood 100.00 3",
        "2015 September Birch 600.00 1",
        "2015 September Cedar 80.00 2",
        "2015 September Alder -100.00 3",
        "2016 January Alder 40.00 1",
    ]


def test_json_report_is_written_as_single_file(folder):
    (file,) = Path(folder.folders("expense_types_above_average")[0]).glob("*.json")
    assert file.read_text() == (
        '{"ExpenseTypesAboveAverage":[{"ExpenseType":"IT","TwoMonthSpend":1150.00},'
        '{"ExpenseType":"Grants","TwoMonthSpend":840.00}]}\n'
    )


def test_filter_above_average_excludes_total_equal_to_mean(spark):
    large_total = Decimal(10**20)
    totals = [
        (large_total + Decimal("0.01"),),
        (large_total,),
        (large_total - Decimal("0.01"),),
        (None,),
    ]
    result_df = filter_above_average(
        spark.createDataFrame(totals, "spend decimal(38,2)"), "spend"
    )
    assert collect_rows(result_df.select("spend")) == totals[:1]


def test_rank_movement_compares_with_most_recent_month_in_top_k(star):
    assert collect_rows(expenses.expense_area_rank_movement(star, k=2)) == [
        (2015, "July", "North", 500, 1, None, "New", None),
        (2015, "July", "South", 300, 2, None, "New", None),
        (2015, "August", "East", 400, 1, None, "New", None),
        (2015, "August", "North", 250, 2, 1, "Down", 1),
        (2015, "September", "South", 600, 1, 2, "Up", 1),
        (2015, "September", "North", 80, 2, 2, "No Change", 0),
        (2016, "January", "North", 40, 1, 2, "Up", 1),
    ]


def test_time_hierarchy_accumulates_spend_across_years_and_ranks_supplier_months(
    folder,
):
    assert read_exported_report(folder, "supplier_time_hierarchy") == [
        "2015 September Birch 600.00 1150.00 1",
        "2015 August Alder 400.00 900.00 2",
        "2015 September Alder -100.00 800.00 3",
        "2015 August Birch 250.00 550.00 4",
        "2015 July Alder 500.00 500.00 5",
        "2015 July Birch 300.00 300.00 6",
        "2015 September Cedar 80.00 230.00 7",
        "2015 August Cedar 50.00 150.00 8",
        "2015 July Cedar 100.00 100.00 9",
        "2015 July Dogwood 100.00 100.00 9",
        "2016 January Alder 40.00 840.00 1",
    ]


def test_monthly_trend_is_chronological_with_null_change_after_gaps(star):
    assert collect_rows(dashboard.monthly_spend_trend(star)) == [
        (2015, 7, "July", 4, 1000, None),
        (2015, 8, "August", 3, 700, -300),
        (2015, 9, "September", 3, 580, -120),
        (2016, 1, "January", 1, 40, None),
    ]


def test_spend_overview_totals(star):
    assert collect_rows(dashboard.spend_overview(star)) == [(2520, 12, 4)]
