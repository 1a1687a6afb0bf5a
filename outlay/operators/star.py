"""Star schema definition, with the joins and aggregations shared by all reports."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.money import sum_counts, payment_aggregates, total
from outlay.functions.names import canonical_spelling, member_key
from outlay.operators.skew import join_skewed
from outlay.operators.staging import ensure_columns
from outlay.schemas import TABLES, text_schema
from outlay.sources.scratch import materialize

FACTS = "fact_invoice"
FACT_COLUMNS = tuple(TABLES[FACTS].names)
FACT_PARTITION = "year_month"
MONTHLY = ("year", "month")


@dataclass(frozen=True)
class Dimension:
    """A dimension's table name, key and value columns, and cleaned source column."""

    table: str
    key: str
    value: str
    source: str

    @property
    def member(self) -> str:
        """Name of the temporary column that holds the normalized value."""
        return f"{self.value}_member"

    def identity(self, col_name: str) -> Column:
        """Return the natural key expression that identifies a dimension member."""
        return F.col(col_name) if self == DATE else member_key(col_name)


DATE = Dimension("dim_date", "date_key", "full_date", "clean_date")
SUPPLIER = Dimension("dim_supplier", "supplier_key", "supplier_name", "clean_supplier")
EXPENSE_TYPE = Dimension(
    "dim_expense_type", "expense_type_key", "expense_type", "clean_expense_type"
)
EXPENSE_AREA = Dimension(
    "dim_expense_area", "expense_area_key", "expense_area", "clean_expense_area"
)
NAMED_DIMENSIONS = (SUPPLIER, EXPENSE_TYPE, EXPENSE_AREA)
DIMENSIONS = (DATE, *NAMED_DIMENSIONS)


class StarSchema:
    """A fact table with one row per payment line, and its four dimensions.

    ``read_table`` returns a table by name, like ``OutputFolder.table`` or ``spark.table``. Tables
    are opened lazily, so a report only requires the tables it reads.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._table = cache(read_table)

    @property
    def facts(self) -> DataFrame:
        return self._table(FACTS).select(*FACT_COLUMNS)

    @property
    def traced_facts(self) -> DataFrame:
        """Facts with the ``source_file`` lineage column, which is null if loaded externally."""
        facts = ensure_columns(self._table(FACTS), text_schema(["source_file"]))
        return facts.select(*FACT_COLUMNS, "source_file")

    def __getitem__(self, dimension: Dimension) -> DataFrame:
        return self._table(dimension.table)

    def between(self, first_month: int, last_month: int) -> "StarSchema":
        """Return a star schema with facts filtered to an inclusive range of yyyyMM months."""
        facts = self._table(FACTS)
        facts = facts.filter(
            F.col(DATE.key).between(first_month * 100, last_month * 100 + 99)
        )
        if FACT_PARTITION in facts.columns:
            facts = facts.filter(F.col(FACT_PARTITION).between(first_month, last_month))
        return self.with_facts(facts)

    def with_facts(self, facts: DataFrame) -> "StarSchema":
        """Return a star schema with the same dimensions and the given fact table."""
        return StarSchema(lambda name: facts if name == FACTS else self._table(name))


def join_dimensions(
    df: DataFrame, star: StarSchema, dimensions: Sequence[Dimension], how: str = "inner"
) -> DataFrame:
    """Join each given dimension on its key to add its value column.

    An inner join drops rows with a null or unmatched key; a left join gives them a null value.
    """
    # Join suppliers first, while rows are still narrow: it is the only join that may shuffle.
    for dimension in sorted(dimensions, key=lambda dimension: dimension != SUPPLIER):
        members = star[dimension].select(dimension.key, dimension.value)
        df = df.join(members, dimension.key, how)
    return df


def star_join(
    star: StarSchema,
    dimensions: Sequence[Dimension],
    how: str = "inner",
    traced: bool = False,
) -> DataFrame:
    """Join the facts to only the given dimensions. Set ``traced`` to include ``source_file``."""
    facts = star.traced_facts if traced else star.facts
    if SUPPLIER in dimensions:
        suppliers = star[SUPPLIER].select(SUPPLIER.key, SUPPLIER.value)
        facts = join_skewed(facts, suppliers, SUPPLIER.key, how)
    return join_dimensions(facts, star, [d for d in dimensions if d != SUPPLIER], how)


def denormalize_facts(star: StarSchema) -> DataFrame:
    """Return all facts with their date key and dimension values, null for unmatched keys."""
    value_cols = (dimension.value for dimension in DIMENSIONS)
    return star_join(star, DIMENSIONS, "left").select(DATE.key, *value_cols, "amount")


def denormalize_facts_with_source(star: StarSchema) -> DataFrame:
    """Like ``denormalize_facts``, but return ``source_file`` instead of the date key."""
    value_cols = (dimension.value for dimension in DIMENSIONS)
    return star_join(star, DIMENSIONS, "left", traced=True).select(
        "source_file", *value_cols, "amount"
    )


def with_comparable_names(denormalized: DataFrame) -> DataFrame:
    """Normalize member names, whose stored case depends on the load that first inserted them."""
    return denormalized.withColumns(
        {d.value: member_key(d.value) for d in NAMED_DIMENSIONS}
    )


def aggregate_monthly_subtotals(star: StarSchema) -> StarSchema:
    """Pre-aggregate the facts by month and each named dimension's key in a single pass.

    Each subtotal has a key for its own dimension only, and one day of its month as the date. Spend
    reports by one dimension and whole months give the same results, but counts are not preserved.
    """
    keys = [dimension.key for dimension in NAMED_DIMENSIONS]
    month_cols = ["cal_year", "cal_month"]
    subtotals = (
        star.facts.join(star[DATE], DATE.key, "left")
        .groupingSets([[key, *month_cols] for key in keys], *keys, *month_cols)
        .agg(F.min(DATE.key).alias(DATE.key), F.sum("amount").alias("amount"))
    )
    return star.with_facts(materialize(subtotals.select(*FACT_COLUMNS), "subtotals"))


def dated_facts(star: StarSchema) -> DataFrame:
    """Return facts with a known date, adding ``full_date``, ``year``, ``quarter`` and ``month``."""
    calendar = star[DATE].selectExpr(
        "date_key",
        "full_date",
        "cal_year AS year",
        "cal_quarter AS quarter",
        "cal_month AS month",
    )
    return star.facts.join(calendar, "date_key")


def reaggregate_spend(
    totals: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Roll up ``payment_count`` and ``total_spend`` to a coarser grain."""
    return totals.groupBy(*group_cols).agg(
        sum_counts("payment_count").alias("payment_count"),
        total("total_spend").alias("total_spend"),
    )


def aggregate_spend(
    star: StarSchema, *dimensions: Dimension, periods: Sequence[str] = ()
) -> DataFrame:
    """Compute ``payment_count`` and ``total_spend`` by named dimensions and calendar period.

    Members are grouped by name, since one name can have several keys. Facts are pre-aggregated by
    key before each dimension join, so even the most frequent supplier contributes only a few rows.
    If ``periods`` is empty, undated facts are included.
    """
    facts = dated_facts(star) if periods else star.facts
    keys = [dimension.key for dimension in dimensions]
    totals = facts.groupBy(*keys, *periods).agg(*payment_aggregates())
    for dimension in dimensions:
        member = member_key(dimension.value).alias(dimension.member)
        totals = totals.join(
            star[dimension].select(dimension.key, member), dimension.key
        )
    return reaggregate_spend(
        totals, [*(dimension.member for dimension in dimensions), *periods]
    )


def with_display_names(
    totals: DataFrame, star: StarSchema, *dimensions: Dimension
) -> DataFrame:
    """Add each member's canonical display name to the output of ``aggregate_spend``."""
    for dimension in dimensions:
        display_names = (
            star[dimension]
            .groupBy(member_key(dimension.value).alias(dimension.member))
            .agg(canonical_spelling(dimension.value).alias(dimension.value))
        )
        totals = totals.join(display_names, dimension.member, "left")
    return totals


def aggregate_monthly_spend(star: StarSchema, dimension: Dimension) -> DataFrame:
    """Compute ``monthly_spend`` by member, ``year`` and ``month``, omitting empty months."""
    totals = aggregate_spend(star, dimension, periods=MONTHLY)
    return totals.select(
        dimension.member, *MONTHLY, F.col("total_spend").alias("monthly_spend")
    )
