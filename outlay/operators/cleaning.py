"""Clean staged rows with a single filter and projection, in batch or streaming mode."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.conversions import parse_amount, parse_date
from outlay.functions.evaluation import evaluate_once
from outlay.functions.names import member_key, normalize_name, trimmed_key

# A row with all of these columns null carries no payment information.
ESSENTIAL_COLUMNS = ("department", "entity", "expense_type", "supplier", "amount")

# Cleaned columns that are copied unchanged, mapped to their raw source columns.
COPIED_COLUMNS = {
    "clean_dept": "department",
    "clean_expense_type": "expense_type",
    "clean_expense_area": "expense_area",
}


@dataclass(frozen=True)
class NameMask:
    """The ``marker`` that publishers use for a private payee, and the ``token`` that replaces it.

    Matching ignores case and trailing spaces. A ``lenient`` mask also ignores leading spaces.
    """

    marker: str = "Personal Expense, Name Withheld"
    token: str = "WITHHELD"
    lenient: bool = False

    def matches(self, supplier: Column | str) -> Column:
        """Check whether the supplier name matches the marker."""
        key_fn = trimmed_key if self.lenient else member_key
        return key_fn(supplier) == key_fn(F.lit(self.marker))

    def mask_supplier(self, supplier: str) -> Column:
        """Replace the marker with the token, leaving other names unchanged."""
        return F.when(self.matches(supplier), self.token).otherwise(F.col(supplier))

    def names_a_firm(self, name_key: Column) -> Column:
        """Check that a normalized name identifies a payee: it is neither empty nor the marker."""
        return ~name_key.isin(F.lit(""), normalize_name(F.lit(self.marker)))


def is_blank(columns: Sequence[str] = ESSENTIAL_COLUMNS) -> Column:
    """Check whether all of the columns are null. Empty strings do not count as null."""
    return reduce(operator.and_, map(F.isnull, columns))


def drop_blank_rows(staged: DataFrame) -> DataFrame:
    """Drop the blank rows that spreadsheet exports leave behind."""
    return staged.filter(~is_blank())


def add_clean_columns(staged: DataFrame, mask: NameMask = NameMask()) -> DataFrame:
    """Add the six typed columns alongside the raw ones, recomputing them if they already exist."""
    return staged.withColumns(
        {
            "clean_date": parse_date("date_of_payment"),
            "clean_amount": parse_amount("amount"),
            "clean_supplier": mask.mask_supplier("supplier"),
            **{clean: F.col(raw) for clean, raw in COPIED_COLUMNS.items()},
        }
    )


def clean_staging(staged: DataFrame, mask: NameMask = NameMask()) -> DataFrame:
    """Drop blank rows and add the typed columns. This operation is idempotent."""
    return add_clean_columns(drop_blank_rows(staged), mask)


def filter_named_suppliers(df: DataFrame, mask: NameMask = NameMask()) -> DataFrame:
    """Keep rows whose ``supplier`` identifies a firm; add the normalized name as ``name_key``."""
    normalized = df.withColumn("name_key", evaluate_once(normalize_name("supplier")))
    return normalized.filter(mask.names_a_firm(F.col("name_key")))
