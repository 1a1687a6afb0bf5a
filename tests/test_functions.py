import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from outlay.functions.conversions import parse_amount, parse_date
from outlay.functions.dates import date_key, date_parts, file_month, year_month
from outlay.functions.money import amount_band
from outlay.functions.movement import movement_label, positions_moved
from outlay.functions.names import (
    identifying_code,
    member_key,
    normalize_name,
    trimmed_key,
)
from tests.compare import collect_rows


def evaluate_column_function(spark, column_fn, inputs, data_type="string") -> dict:
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", column_fn("value")).collect())


def test_parse_date_accepts_only_valid_day_first_dates(spark):
    third_of_july = [
        "03-07-2015",
        "3-7-2015",
        "03/07/2015",
        "03.07/2015",
        "  03-07-2015 ",
    ]
    invalid_inputs = [
        "31-02-2015",
        "29-02-1900",
        "03-07-15",
        "2015-07-03",
        "03-07-2015 10:00",
        "42188",
    ]
    invalid_inputs += [
        "03-07-2015\t",
        "03-07-2015\n",
        "003-07-2015",
        "01-01-0000",
        "0-1-2015",
        "",
        None,
    ]
    expected = dict.fromkeys(third_of_july, date(2015, 7, 3)) | dict.fromkeys(
        invalid_inputs
    )
    expected |= {
        "29-02-2016": date(2016, 2, 29),
        "1.1.0001": date.min,
        "31-12-9999": date.max,
    }
    assert evaluate_column_function(spark, parse_date, expected) == expected


def test_parse_amount_strips_formatting_and_rounds_to_two_decimals(spark):
    valid_cases = {
        "£1,234.50": "1234.50",
        '"2,000"': "2000",
        "-£45.10": "-45.10",
        "£ 150.00 ": "150",
        ".5": "0.5",
        "+5.": "5",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.234,56": "1.23",
        "9999999999999999.994": "9999999999999999.99",
        "0" * 50 + "1." + "4" * 50: "1.44",
    }
    # The mis-encoded pound signs are synthetic test data.
    invalid_inputs = [
        "(12.00)",
        "1e3",
        "N/A",
        "9999999999999999.995",
        "9" * 60,
        "Â£5",
        "\ufffd5",
        "€5",
    ]
    invalid_inputs += ["\t5", "5\n", "5\xa0", "- 5", "5 CR", "£-", ".", "", None]
    expected = {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert evaluate_column_function(spark, parse_amount, expected) == expected


def test_parse_amount_matches_python_reference_on_random_input(spark):
    def parse_in_python(text):
        stripped = re.sub('[£,"]', "", text).strip(" ")
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", stripped):
            return None
        return Decimal(stripped).quantize(Decimal("0.01"), ROUND_HALF_UP)

    rng = random.Random(1)
    texts = {
        "".join(rng.choices('0145599..,£"-+ e', k=rng.randint(1, 8)))
        for _ in range(5000)
    }
    assert evaluate_column_function(spark, parse_amount, texts) == {
        text: parse_in_python(text) for text in texts
    }


def test_name_keys_strip_progressively_more_whitespace(spark):
    name = " Café\t Øst\xa0Ltd. "
    keys = [
        evaluate_column_function(spark, key_fn, [name])[name]
        for key_fn in (member_key, trimmed_key, normalize_name)
    ]
    assert keys == [" café\t øst\xa0ltd.", "café\t øst\xa0ltd.", "caféøstltd."]


def test_identifying_code_requires_a_digit(spark):
    expected = {
        "XA1 2BC": "xa12bc",
        "N/A": None,
        "Overseas": None,
        "": None,
        None: None,
    }
    assert evaluate_column_function(spark, identifying_code, expected) == expected


def test_derives_calendar_columns(spark):
    dates_df = spark.createDataFrame([(date(2015, 9, 3),), (date.min,)], "day date")
    calendar_df = dates_df.select(
        date_key("day"), year_month("day"), *date_parts("day").values()
    )
    assert collect_rows(calendar_df) == [
        (20150903, "2015-09", 3, 9, "September", 3, 2015),
        (10101, "0001-01", 1, 1, "January", 1, 1),
    ]


def test_file_month_requires_valid_month_suffix(spark):
    invalid_names = [
        "a_2015-13.csv",
        "a_2015-07.CSV",
        "a_2015-07.csv\n",
        "2015-07.csv",
        "a_2015-07xcsv",
    ]
    expected = {"a_2014-01_2015-07.csv": "2015-07"} | dict.fromkeys(invalid_names)
    assert evaluate_column_function(spark, file_month, expected) == expected


def test_rank_movement_label_and_positions_moved(spark):
    ranks_df = spark.createDataFrame(
        [(1, None), (1, 4), (5, 3), (2, 2)], "rank long, previous long"
    )
    rank_columns = ranks_df["rank"], ranks_df["previous"]
    assert collect_rows(
        ranks_df.select(movement_label(*rank_columns), positions_moved(*rank_columns))
    ) == [
        ("New", None),
        ("Up", 3),
        ("Down", 2),
        ("No Change", 0),
    ]


def test_amount_band_is_monotonic(spark):
    rng = random.Random(2)
    pence = {
        rng.randrange(-(10**digits), 10**digits)
        for digits in range(38)
        for _ in range(30)
    }
    amounts = [Decimal(f"{value + offset}E-2") for value in pence for offset in (0, 1)]
    bands = evaluate_column_function(
        spark, amount_band, [None, *amounts], "decimal(38,2)"
    )
    bands_in_amount_order = [bands[amount] for amount in (None, *sorted(amounts))]
    assert bands_in_amount_order == sorted(bands_in_amount_order)
    assert len(set(bands_in_amount_order)) > 500
