"""Streaming jobs that incrementally maintain monthly totals and rankings.

Each micro-batch is screened and aggregated independently, then merged into the stored totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from outlay.functions.dates import year_month
from outlay.functions.evaluation import evaluate_once
from outlay.functions.money import payment_aggregates, total
from outlay.functions.names import member_key
from outlay.operators.cleaning import NameMask, clean_staging
from outlay.operators.ranking import top_k_per_group
from outlay.operators.screening import BlockedNames
from outlay.operators.star import reaggregate_spend
from outlay.plans.blocklists import Blocklists, load_blocklists
from outlay.plans.maintenance import compact_small_folders
from outlay.sources.output import Load, new_load
from outlay.streaming.batches import MAX_FOLDERS, batch_month_filter, publish_batches

AREA_TOTALS = "area_totals"
SUPPLIER_SUBTOTALS = "supplier_subtotals"
SUPPLIER_RANKING = "supplier_ranking"


def track_monthly_spend(
    staged_df: DataFrame, blocklists: Blocklists, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain payment counts and spend per month and expense area in ``area_totals``.

    Each batch is upserted: its totals are added to matching rows, and new keys are inserted.
    A null month or area forms its own group.
    """
    with new_load(staged_df.sparkSession, output) as setup_load:
        blocked_names = load_blocklists(setup_load, blocklists)

    def upsert_totals(load: Load, batch_df: DataFrame) -> None:
        group_cols = ["year_month", "area_key"]
        valid_df = _filter_valid_lines(batch_df, blocked_names).withColumn(
            "area_key", member_key("expense_area")
        )
        totals_df = valid_df.groupBy(group_cols).agg(
            *payment_aggregates("clean_amount")
        )
        if AREA_TOTALS in load:
            totals_df = reaggregate_spend(
                totals_df.unionByName(load.table(AREA_TOTALS)), group_cols
            )
        load.replace(AREA_TOTALS, totals_df)

    return publish_batches(staged_df, output, AREA_TOTALS, upsert_totals, every)


def track_top_suppliers(
    staged_df: DataFrame,
    blocklists: Blocklists,
    output: str,
    k: int = 3,
    mask: NameMask = NameMask(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each month's top ``k`` suppliers by spend, including ties, in ``supplier_ranking``.

    A credit can drop a top supplier below any other, so subtotals are stored for all suppliers,
    partitioned by month. Only the months present in a batch are read and re-ranked.
    """
    with new_load(staged_df.sparkSession, output) as setup_load:
        blocked_names = load_blocklists(setup_load, blocklists)

    def update_ranking(load: Load, batch_df: DataFrame) -> None:
        valid_df = _filter_valid_lines(batch_df, blocked_names, mask).dropna(
            subset=["year_month", "clean_supplier"]
        )
        keyed_df = valid_df.withColumn("name_key", member_key("clean_supplier"))
        subtotals_df = _supplier_totals(keyed_df, "clean_amount")
        month_filter = batch_month_filter(
            load.append(SUPPLIER_SUBTOTALS, subtotals_df, "year_month")
        )
        compact_small_folders(
            load, SUPPLIER_SUBTOTALS, MAX_FOLDERS, combine=_supplier_totals
        )
        totals_df = _supplier_totals(
            load.table(SUPPLIER_SUBTOTALS).filter(month_filter)
        )
        ranking_df = top_k_per_group(totals_df, "monthly_spend", ["year_month"], k)
        if SUPPLIER_RANKING in load:
            ranking_df = ranking_df.unionByName(
                load.table(SUPPLIER_RANKING).filter(~month_filter)
            )
        load.replace(SUPPLIER_RANKING, ranking_df.hint("rebalance"))

    return publish_batches(staged_df, output, SUPPLIER_RANKING, update_ranking, every)


def _filter_valid_lines(
    staged_df: DataFrame, blocked_names: BlockedNames, mask: NameMask = NameMask()
) -> DataFrame:
    valid_df = clean_staging(blocked_names.exclude(staged_df), mask)
    return valid_df.withColumn("year_month", evaluate_once(year_month("clean_date")))


def _supplier_totals(rows: DataFrame, amount: str = "monthly_spend") -> DataFrame:
    return rows.groupBy("year_month", "name_key").agg(
        total(amount).alias("monthly_spend")
    )
