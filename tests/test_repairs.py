"""Test that repairs recover values from each publisher's format. All corrupted text is synthetic."""

import random
from datetime import date, timedelta
from decimal import Decimal

from outlay.audits.repairs import propose_amount_repairs, propose_date_repairs
from outlay.operators.cleaning import clean_staging
from outlay.schemas import STAGING
from tests.compare import sort_rows


def continental(amount):
    return f"{amount:,}".translate(str.maketrans(",.", ".,"))


DATE_REPAIR_CASES = [
    ("stray_spacing", "{:%d-%m-%Y}\t".format),
    ("stray_spacing", "\xa0 {:%d/%m/%Y}".format),
    ("time_of_day", "{:%d-%m-%Y} 00:00".format),
    ("time_of_day", " {:%d.%m.%Y} 9:30:05 ".format),
    ("year_first", "{:%Y-%m-%d}".format),
    ("two_digit_year", "{:%d/%m/%y}".format),
    ("month_name", "{:%d-%b-%Y}".format),
    ("month_name", lambda day: f"{day.day} {day:%B %Y}".upper()),
    ("serial_number", lambda day: str((day - date(1899, 12, 30)).days)),
]
AMOUNT_REPAIR_CASES = [
    ("stray_spacing", "\t{}".format),
    ("stray_spacing", "£{:,}\xa0".format),
    ("broken_pound_sign", "Â£{:,}".format),
    ("broken_pound_sign", "\ufffd{}".format),
    ("decimal_comma", continental),
    ("broken_pound_sign+decimal_comma", lambda amount: f"Â£{continental(amount)}"),
]
CREDIT_REPAIR_CASES = [
    ("brackets", "(£{:,})".format),
    ("credit_suffix", "{} CR".format),
    ("broken_pound_sign", "-Â£{}".format),
    ("brackets+decimal_comma", lambda magnitude: f"({continental(magnitude)})"),
    ("credit_suffix+decimal_comma", lambda magnitude: f"{continental(magnitude)} CR"),
    ("stray_spacing+broken_pound_sign+brackets", "(Â£{})\t".format),
]


def make_cleaned_df(spark, column, raw_values):
    rows = [{"supplier": "Elm", column: text} for text in raw_values]
    return clean_staging(spark.createDataFrame(rows, STAGING))


def test_date_repairs_parse_known_formats_and_skip_other_values(spark):
    dates = [date(2000, 1, 1) + timedelta(offset) for offset in range(0, 9000, 59)]
    expected = [
        (fmt(day), rule, day) for day in dates for rule, fmt in DATE_REPAIR_CASES
    ]
    expected += [
        (f"{day:%m/%d/%Y}", "month_first", day) for day in dates if day.day > 12
    ]
    skipped = [
        "07/03/2015",
        "03-07-2015",
        "31-02-2016",
        "2015-13-01",
        "3-Foo-2015",
        "tbc",
        "2015",
    ]
    skipped += ["1 Junk 2016", "1 Marc 2016", "9" * 30, "03-07-2015\n", "\t", "", None]
    df = make_cleaned_df(
        spark, "date_of_payment", [text for text, *_ in expected] + skipped
    )
    proposals = propose_date_repairs(df).select(
        "date_of_payment", "rule", "proposed_date"
    )
    assert sort_rows(proposals) == sort_rows(expected)


def test_amount_repairs_parse_known_formats_and_skip_other_values(spark):
    rng = random.Random(14)
    magnitudes = [
        Decimal(rng.randrange(10**digits)).scaleb(-2) for digits in range(1, 19)
    ]
    amounts = magnitudes + [-value for value in magnitudes]
    expected = [
        (fmt(value), rule, value)
        for value in amounts
        for rule, fmt in AMOUNT_REPAIR_CASES
    ]
    expected += [
        (fmt(value), rule, -value)
        for value in magnitudes
        for rule, fmt in CREDIT_REPAIR_CASES
    ]
    skipped = [
        "£1,234.50",
        "1,234",
        "(N/A)",
        "(-5)",
        "1.2E+05",
        "€5",
        "£-",
        "CR",
        "5\t5",
        "",
        None,
    ]
    skipped += [f"({'9' * 17})"]
    df = make_cleaned_df(spark, "amount", [text for text, *_ in expected] + skipped)
    assert sort_rows(
        propose_amount_repairs(df).select("amount", "rule", "proposed_amount")
    ) == sort_rows(expected)


def test_misparsed_amount_is_returned_with_proposed_repair(spark):
    (row,) = propose_amount_repairs(
        make_cleaned_df(spark, "amount", ["1.234,50"])
    ).collect()
    assert (row.clean_amount, row.proposed_amount) == (
        Decimal("1.23"),
        Decimal("1234.50"),
    )


def test_two_digit_year_resolves_to_century_nearest_file_date(spark):
    expected_years = {"a_2015-07.csv": 1999, "a_2070-01.csv": 2099, "notes.txt": 1999}
    rows = [
        {"supplier": "Elm", "date_of_payment": "01-02-99", "source_file": f}
        for f in expected_years
    ]
    proposals = propose_date_repairs(
        clean_staging(spark.createDataFrame(rows, STAGING))
    ).collect()
    assert {
        row.source_file: row.proposed_date.year for row in proposals
    } == expected_years
