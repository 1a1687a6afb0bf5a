"""Data quality checks on the published extracts, reporting issues for publishers to correct.

``staged`` is the raw staging table and ``cleaned`` the result of ``clean_staging``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.functions.conversions import parse_amount
from outlay.functions.dates import file_month, year_month
from outlay.functions.money import sum_counts
from outlay.functions.names import trim_name
from outlay.operators.cleaning import NameMask, is_blank
from outlay.operators.repeats import find_duplicate_candidates
from outlay.schemas import DECLARED_LENGTHS, LINE_COLUMNS, SPEND, STAGING_COLUMNS

# The columns from department to description; a row counts as empty if all of them are blank.
_MAIN_COLUMNS = STAGING_COLUMNS[:9]


def count_blank_rows(staged: DataFrame) -> DataFrame:
    """Return one row of counts: staged, empty, dropped by cleaning, and empty but not dropped."""
    is_empty = is_blank(_MAIN_COLUMNS)
    is_dropped = is_blank()
    return staged.agg(
        F.count("*").alias("staged_rows"),
        F.count_if(is_empty).alias("empty_rows"),
        F.count_if(is_dropped).alias("dropped_rows"),
        F.count_if(is_empty & ~is_dropped).alias("empty_rows_left"),
    )


def find_invalid_dates(cleaned: DataFrame) -> DataFrame:
    """Return rows with a missing or unparseable date."""
    invalid_rows = cleaned.filter(F.isnull("clean_date"))
    return invalid_rows.select("source_file", "transaction_number", "date_of_payment")


def find_invalid_amounts(cleaned: DataFrame) -> DataFrame:
    """Return rows with a missing or unparseable amount, which contribute nothing to totals."""
    invalid_rows = cleaned.filter(F.isnull("clean_amount"))
    return invalid_rows.select("source_file", "transaction_number", "amount")


def preview(cleaned: DataFrame, num_rows: int = 50) -> DataFrame:
    """Return raw and cleaned values for a few arbitrary rows, without a full scan."""
    raw_columns = ("source_file", "date_of_payment", "amount", "supplier")
    return cleaned.select(
        *raw_columns, "clean_date", "clean_amount", "clean_supplier"
    ).limit(num_rows)


def find_masked_names(staged: DataFrame, mask: NameMask = NameMask()) -> DataFrame:
    """Apply the lenient mask to each supplier spelling and flag those the strict mask misses."""
    strict = replace(mask, lenient=False)
    lenient = replace(mask, lenient=True)
    spellings = staged.filter(F.isnotnull("supplier")).groupBy("supplier").count()
    return spellings.select(
        "supplier",
        lenient.mask_supplier("supplier").alias("masked_supplier"),
        (lenient.matches("supplier") & ~strict.matches("supplier")).alias(
            "missed_by_final_rule"
        ),
        F.col("count").alias("row_count"),
    )


def profile_columns(staged: DataFrame) -> DataFrame:
    """Profile each staging column: nulls, blanks, distinct values and length violations."""
    unpivoted = staged.unpivot([], list(STAGING_COLUMNS), "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").count()
    # Zero-count placeholders ensure one output row per column even when staging is empty.
    placeholders = staged.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(STAGING_COLUMNS))).alias("column_name"),
        F.lit(0).alias("count"),
    )
    limits = F.map_from_arrays(
        F.lit(list(DECLARED_LENGTHS)), F.lit([*DECLARED_LENGTHS.values()])
    )
    row_count = F.col("count")
    length = F.length("value")
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_counts(F.when(F.isnull("value"), row_count)).alias("null_count"),
            sum_counts(F.when(trim_name("value") == "", row_count)).alias(
                "blank_count"
            ),
            F.count("value").alias("distinct_count"),
            F.max(length).alias("max_length"),
            sum_counts(F.when(length > limits[F.col("column_name")], row_count)).alias(
                "too_long_count"
            ),
        )
    )


def summarize_quality_by_file(cleaned: DataFrame) -> DataFrame:
    """Count each file's unparseable values, missing suppliers and rows dated outside its month.

    ``late_rows`` and ``future_rows`` are null if the file name contains no month.
    """
    by_month = cleaned.groupBy(
        "source_file", year_month("clean_date").alias("paid")
    ).agg(
        F.count("*").alias("rows"),
        F.count("clean_amount").alias("amounts"),
        F.count_if(trim_name("supplier") != "").alias("suppliers"),
    )
    row_count = F.col("rows")
    paid_month = F.col("paid")
    source_month = file_month("source_file")
    return by_month.groupBy("source_file").agg(
        F.sum(row_count).alias("row_count"),
        sum_counts(F.when(paid_month.isNull(), row_count)).alias("bad_dates"),
        F.sum(row_count - F.col("amounts")).alias("bad_amounts"),
        F.sum(row_count - F.col("suppliers")).alias("missing_suppliers"),
        F.when(
            source_month.isNotNull(),
            sum_counts(F.when(paid_month < source_month, row_count)),
        ).alias("late_rows"),
        F.when(
            source_month.isNotNull(),
            sum_counts(F.when(paid_month > source_month, row_count)),
        ).alias("future_rows"),
    )


def find_duplicate_lines(cleaned: DataFrame) -> DataFrame:
    """Find rows duplicated within or across files, with the excess spend the duplicates add."""
    per_file = (
        find_duplicate_candidates(cleaned, LINE_COLUMNS)
        .groupBy(*STAGING_COLUMNS)
        .count()
    )
    line_counts = per_file.groupBy(*LINE_COLUMNS).agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("file_count"),
        F.min("source_file").alias("first_file"),
    )
    excess = parse_amount("amount") * (F.col("copies") - 1)
    return line_counts.filter("copies > 1").withColumn(
        "excess_amount", excess.cast(SPEND)
    )
