"""Boundary tests for payment audits and procurement reports, using hand-checked synthetic rows."""

import math
from datetime import date
from decimal import Decimal

import pytest

from outlay import StarSchema
from outlay.audits import payments, suppliers
from outlay.operators.cleaning import clean_staging
from outlay.operators.screening import BlockedNames
from outlay.reports import procurement
from outlay.schemas import STAGING, TABLES
from outlay.sources.typed_lists import blocklist_from_names
from tests.awkward import MARKER, make_dim_date_row
from tests.compare import sort_rows


def make_cleaned_df(spark, columns: str, *records):
    rows = [dict(zip(columns.split(), record)) for record in records]
    return clean_staging(spark.createDataFrame(rows, STAGING))


def warehouse(spark, *facts) -> StarSchema:
    """Build a star schema from (date, supplier key, pounds) facts with one expense type and area."""
    date_rows = {day: make_dim_date_row(date.fromisoformat(day)) for day, *_ in facts}
    tables = {
        "fact_invoice": [
            (date_rows[d]["date_key"], key, 1, 1, Decimal(amount))
            for d, key, amount in facts
        ],
        "dim_date": list(date_rows.values()),
        "dim_supplier": [(1, "Elm"), (2, "Oak"), (3, "ELM "), (4, "Yew")],
        "dim_expense_type": [(1, "Rent")],
        "dim_expense_area": [(1, "North")],
    }
    return StarSchema(lambda name: spark.createDataFrame(tables[name], TABLES[name]))


def test_duplicate_payment_requires_different_transaction_number_within_a_week(spark):
    cleaned_df = make_cleaned_df(
        spark,
        "supplier amount date_of_payment transaction_number",
        ("Elm", "90", "1-7-2015", "a"),
        ("Elm", "90", "1-7-2015", "a"),
        ("E LM", "£90.00", "8-7-2015", "b"),
        ("Elm", "90", "16-7-2015", "c"),
        ("Elm", "90", "17-7-2015", "c"),
        (MARKER, "5", "1-7-2015", "d"),
        (MARKER, "5", "1-7-2015", "e"),
    )
    assert sort_rows(payments.find_suspected_duplicate_payments(cleaned_df)) == [
        ("elm", 90, date(2015, 7, 8), "b", 1)
    ]


def test_credit_matches_latest_payment_on_or_before_its_date(spark):
    star = warehouse(
        spark,
        ("2014-01-01", 1, "-50"),
        ("2014-01-02", 1, "50"),
        ("2014-01-05", 1, "50"),
        ("2014-01-05", 1, "-50"),
        ("2014-01-06", 2, "50"),
        *[("2014-01-09", 1, "-50")] * 2,
    )
    assert sort_rows(payments.match_credits(star).select("days_between")) == [
        (None,),
        (0,),
        (4,),
        (4,),
    ]


def test_split_purchase_requires_multiple_transactions_under_approval_limit(spark):
    cleaned_df = make_cleaned_df(
        spark,
        "supplier date_of_payment transaction_number amount",
        ("Elm", "1-7-2015", "a", "99.99"),
        ("ELM ", "1-7-2015", "b", "0.01"),
        ("Elm", "1-7-2015", "c", "100"),
        ("Elm", "2-7-2015", "d", "60"),
        ("Oak", "1-7-2015", "e", "60"),
        ("Oak", "1-7-2015", "e", "60"),
    )
    result_df = payments.find_split_purchases(cleaned_df, approval_limit=100)
    assert sort_rows(result_df) == [
        (None, "elm", date(2015, 7, 1), 2, Decimal("99.99"), 100)
    ]


def test_leading_digit_is_first_nonzero_digit(spark):
    amounts = ("0.04", "4999.99", "40", "100", "0", "-700")
    star = warehouse(spark, *(("2014-01-01", 1, amount) for amount in amounts))
    (row,) = payments.leading_digit_screen(star).collect()
    assert (row.payment_count, row.overused_digit) == (4, 4)
    assert row.excess_share == pytest.approx(0.75 - math.log10(1.25))


def test_supplier_is_marked_moved_only_when_all_previous_addresses_are_inactive(spark):
    cleaned_df = make_cleaned_df(
        spark,
        "supplier date_of_payment supplier_post_code",
        ("Elm", "1-7-2015", "XA1 1AA"),
        ("Elm", "1-8-2015", "XB2 2BB"),
        ("Elm", "1-9-2015", "XC3 3CC"),
        ("ELM", "1-9-2015", "xa11aa"),
        ("Elm", "2-9-2015", "XD4 4DD"),
        ("Elm", "1-10-2015", "N/A"),
        ("Elm", "undated", "XE5 5EE"),
    )
    assert sort_rows(
        suppliers.build_address_history(cleaned_df).select(
            "post_code", "payment_count", "change"
        )
    ) == [
        ("xa11aa", 2, "first"),
        ("xb22bb", 1, "additional"),
        ("xc33cc", 1, "additional"),
        ("xd44dd", 1, "moved"),
    ]


def test_spend_is_off_contract_only_if_supplier_has_a_contract(spark):
    cleaned_df = make_cleaned_df(
        spark,
        "department supplier contract_number amount",
        ("Tides", "Elm", "K1", "1"),
        ("Canals", "ELM", "N/A", "2"),
        ("Canals", "Oak", None, "4"),
        ("Canals", MARKER, "K2", "8"),
        ("Canals", MARKER, None, "16"),
        ("Canals", "Yew", "K3", "32"),
    )
    blocked_names = BlockedNames(typed=blocklist_from_names(spark, ["yew"]))
    assert sort_rows(procurement.contract_coverage(cleaned_df, blocked_names)) == [
        ("canals", "no_contract", 2, 20),
        ("canals", "off_contract", 1, 2),
        ("canals", "on_contract", 1, 8),
        ("tides", "on_contract", 1, 1),
    ]


def test_concentration_groups_by_supplier_name_and_excludes_net_credits(spark):
    amounts_by_supplier = {1: "50", 3: "25", 2: "25", 4: "-10"}
    star = warehouse(
        spark,
        *(("2014-01-01", key, amount) for key, amount in amounts_by_supplier.items()),
    )
    assert sort_rows(procurement.supplier_concentration(star)) == [
        ("Rent", 2, 100, 0.75, 0.625)
    ]


def test_recurring_charge_spans_year_end_and_stops_at_missing_month(spark):
    days = (
        "2013-11-30",
        "2013-12-01",
        "2013-12-20",
        "2014-01-15",
        "2014-03-01",
        "2014-04-01",
    )
    star = warehouse(spark, *((day, 1, "20") for day in days), ("2014-02-01", 1, "21"))
    expected = (1, 20, date(2013, 11, 30), date(2014, 1, 15), 3, 4, 80)
    assert sort_rows(procurement.recurring_charges(star)) == [expected]
