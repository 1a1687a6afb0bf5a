"""Proposed repairs for dates and amounts that a load fails to parse or parses incorrectly.

Loads never apply these repairs. They are for the publisher to confirm, and show how much spend
strict parsing excludes. Each rule rewrites one nonstandard format into text the parsers accept.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.conversions import parse_amount, parse_date
from outlay.functions.dates import MONTH_NAMES, file_month
from outlay.functions.evaluation import evaluate_once

# Matches a value padded with a tab or non-breaking space.
_STRAY_SPACING = (r"(?=.*[\t\xa0])[ \t\xa0]*+([^ \t\xa0]++)[ \t\xa0]*+", "$1")

# Nonstandard formats used by publishers, each with a full-match regex and its replacement.
DATE_RULES = {
    "stray_spacing": _STRAY_SPACING,
    "time_of_day": (r"([-/.0-9]++) [0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?", "$1"),
    "year_first": (r"([0-9]{4})[-/.]([0-9]{1,2})[-/.]([0-9]{1,2})", "$3-$2-$1"),
    "month_first": (r"([0-9]{1,2})[-/.]([0-9]{1,2})[-/.]([0-9]{4})", "$2-$1-$3"),
}
# An amount can have several formatting issues, so these rules are applied in sequence.
AMOUNT_RULES = {
    "stray_spacing": (
        r"(?=.*[\t\xa0])[ \t\xa0]*+([^ \t\xa0]++(?: ++CR)?)[ \t\xa0]*+",
        "$1",
    ),
    "broken_pound_sign": (r"([-(]?)(?:Â£|\ufffd)(.+)", "$1$2"),
    "brackets": (r"\((.+)\)", "-$1"),
    "credit_suffix": (r"([^ ]+) *CR", "-$1"),
}

_MONTH_WORDS = "|".join([*MONTH_NAMES, "Sept", *(month[:3] for month in MONTH_NAMES)])
_NAMED_MONTH = rf"([0-9]{{1,2}})[- ](?=(...))(?i:{_MONTH_WORDS})[- ]([0-9]{{4}})"
_TWO_DIGIT_YEAR = r"[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{2}"
# Fallback reference year when the file name contains none.
_DEFAULT_CENTURY_START = 2000
# Epoch and pattern for spreadsheet serial dates; five digits cover 1927 to 2173.
_SERIAL_ZERO = "1899-12-30"
_SERIAL_NUMBER = "[1-9][0-9]{4}"
_DECIMAL_COMMA = r'[-+£" ]*+[0-9]++(?:\.[0-9]{3})*+,[0-9]{1,2}[" ]*+'


def propose_date_repairs(cleaned: DataFrame) -> DataFrame:
    """Return rows with a repairable invalid date, with the ``rule`` and ``proposed_date``.

    A value that already parses as day-first is never read as month-first. A two-digit year is
    expanded to the year nearest the one in the file name.
    """
    text = F.trim("date_of_payment")
    day, month_abbr, year = (
        F.regexp_extract(text, _NAMED_MONTH, group) for group in (1, 2, 3)
    )
    month = F.array_position(
        F.lit([month[:3] for month in MONTH_NAMES]), F.initcap(month_abbr)
    )
    serial_date = F.date_add(F.lit(_SERIAL_ZERO), text.try_cast("int"))
    serial_date_parts = (part(serial_date) for part in (F.dayofmonth, F.month, F.year))
    ref_year = F.coalesce(
        F.left(file_month("source_file"), F.lit(4)).cast("int"),
        F.lit(_DEFAULT_CENTURY_START),
    )
    full_year = (
        ref_year
        - 50
        + F.pmod(F.right(text, F.lit(2)).try_cast("int") - ref_year + 50, F.lit(100))
    )
    rules = _build_substitutions(text, DATE_RULES) | {
        "two_digit_year": (
            _TWO_DIGIT_YEAR,
            F.concat(F.left(text, F.length(text) - 2), full_year),
        ),
        "month_name": (_NAMED_MONTH, F.concat_ws("-", day, month, year)),
        "serial_number": (_SERIAL_NUMBER, F.concat_ws("-", *serial_date_parts)),
    }
    invalid_rows = cleaned.filter(F.isnull("clean_date"))
    proposals = _apply_first_matching_rule(invalid_rows, text, rules).select(
        "source_file",
        "transaction_number",
        "date_of_payment",
        "repair.rule",
        evaluate_once(parse_date("repair.text")).alias("proposed_date"),
    )
    return proposals.filter(F.isnotnull("proposed_date"))


def propose_amount_repairs(cleaned: DataFrame) -> DataFrame:
    """Return rows with a repairable amount, with the ``rule`` and ``proposed_amount``.

    If several rules apply, their names are joined with ``+``. A decimal comma is the only format
    that silently parses to the wrong amount.
    """
    text = F.col("text")
    rules = _build_substitutions(text, AMOUNT_RULES)
    rules["decimal_comma"] = (_DECIMAL_COMMA, F.translate(text, ",.", "."))
    df = cleaned.withColumn("text", F.trim("amount")).filter(
        _matches_any_rule(text, rules)
    )
    df = df.withColumn("rules", F.array().cast("array<string>"))
    for rule, (pattern, replacement) in rules.items():
        df = df.withColumn(
            "new",
            evaluate_once(F.when(text.rlike(_anchor_pattern(pattern)), replacement)),
        )
        applied_rules = F.array_append("rules", F.when(F.isnotnull("new"), rule))
        df = df.withColumns({"text": F.coalesce("new", text), "rules": applied_rules})
    proposals = df.select(
        "source_file",
        "transaction_number",
        "amount",
        "clean_amount",
        F.array_join("rules", "+").alias("rule"),
        evaluate_once(parse_amount(text)).alias("proposed_amount"),
    )
    return proposals.filter(F.isnotnull("proposed_amount"))


def _build_substitutions(
    text: Column, rules: Mapping[str, tuple[str, str]]
) -> dict[str, tuple[str, Column]]:
    return {
        rule: (pattern, F.regexp_replace(text, _anchor_pattern(pattern), replacement))
        for rule, (pattern, replacement) in rules.items()
    }


def _apply_first_matching_rule(
    df: DataFrame, text: Column, rules: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    """Return matching rows with the first match's ``rule`` and ``text`` in a ``repair`` struct."""
    repairs = (
        F.when(
            text.rlike(_anchor_pattern(pattern)),
            F.struct(F.lit(rule).alias("rule"), replacement.alias("text")),
        )
        for rule, (pattern, replacement) in rules.items()
    )
    matched = df.filter(_matches_any_rule(text, rules))
    return matched.withColumn("repair", evaluate_once(F.coalesce(*repairs)))


def _matches_any_rule(text: Column, rules: Mapping[str, tuple[str, Column]]) -> Column:
    return text.rlike(
        _anchor_pattern("|".join(pattern for pattern, _ in rules.values()))
    )


def _anchor_pattern(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"
