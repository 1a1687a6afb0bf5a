"""Streaming jobs that ingest files and payment lines into staging and the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from outlay.functions.conversions import parse_date
from outlay.functions.dates import year_month
from outlay.operators.cleaning import NameMask, drop_blank_rows
from outlay.operators.star import StarSchema
from outlay.plans.blocklists import Blocklists, load_blocklists
from outlay.plans.deliveries import upsert_deliveries
from outlay.plans.maintenance import compact_small_folders
from outlay.plans.staging import append_screened
from outlay.plans.warehouse import add_payments, claim_warehouse_writer, copy_warehouse
from outlay.schemas import LINE_COLUMNS
from outlay.sources.output import Load, new_load
from outlay.sources.scratch import materialize
from outlay.sources.tables import spread
from outlay.streaming.batches import MAX_FOLDERS, batch_month_filter, publish_batches

DISTINCT_LINES = "distinct_lines"
SEEN_LINES = "seen_lines"


def ingest_deliveries(
    files_df: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming CSV deliveries into staging; a newer version of a file replaces the old."""

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        upsert_deliveries(load, spread(batch_df, by="delivery_id"))
        _compact_tables(load)

    return publish_batches(files_df, output, "deliveries", write_batch, every)


def screen_lines(
    staged_df: DataFrame,
    blocklists: Blocklists,
    output: str,
    mask: NameMask = NameMask(),
    every: str | None = None,
) -> StreamingQuery:
    """Clean incoming lines and route those of blocklisted suppliers away from staging."""
    with new_load(staged_df.sparkSession, output) as setup_load:
        blocked_names = load_blocklists(setup_load, blocklists)

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        append_screened(load, spread(batch_df), blocked_names, mask)
        _compact_tables(load)

    return publish_batches(staged_df, output, "screening", write_batch, every)


def merge_lines(
    staged_df: DataFrame,
    blocklists: Blocklists,
    output: str,
    initial_warehouse: StarSchema | None = None,
    mask: NameMask = NameMask(),
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally load a star schema, starting from a copy of ``initial_warehouse`` if given.

    Each batch's new dimension members and facts are published atomically.
    """
    with new_load(staged_df.sparkSession, output) as setup_load:
        claim_warehouse_writer(setup_load, "a stream")
        blocked_names = load_blocklists(setup_load, blocklists)
        if initial_warehouse is not None:
            copy_warehouse(setup_load, initial_warehouse)

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        add_payments(load, spread(batch_df), blocked_names, mask)
        _compact_tables(load)

    return publish_batches(staged_df, output, "warehouse", write_batch, every)


def deduplicate_lines(
    staged_df: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each non-blank line, across all files, to ``distinct_lines``.

    SHA-256 digests of the lines are retained indefinitely, partitioned by payment month. Duplicates
    share a payment date, so each batch reads only the partitions for its own months.
    """

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        lines = drop_blank_rows(batch_df).select(*LINE_COLUMNS)
        if load.row_count(SEEN_LINES):
            duplicates_df = materialize(
                seen_before(lines, load.table(SEEN_LINES)), "seen-before"
            )
            lines = lines.join(
                duplicates_df, _line_digest() == F.col("digest"), "left_anti"
            )
        appended_df = load.append(DISTINCT_LINES, lines.distinct())
        load.append(SEEN_LINES, _dedup_keys(appended_df), partition_by="year_month")
        _compact_tables(load)

    return publish_batches(staged_df, output, DISTINCT_LINES, write_batch, every)


def _compact_tables(load: Load) -> None:
    """Compact small folders, as needed, in every table that the batch appended to."""
    for table_name in list(load.rows_added):
        compact_small_folders(load, table_name, MAX_FOLDERS)


def _line_digest() -> Column:
    return F.unhex(F.sha2(F.to_json(F.array(*LINE_COLUMNS)), 256))


def _dedup_keys(lines: DataFrame) -> DataFrame:
    month = year_month(parse_date("date_of_payment"))
    return lines.select(month.alias("year_month"), _line_digest().alias("digest"))


def seen_before(lines: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the digests of the lines that already appeared in an earlier batch.

    The history is on the left side of the semi join so that Spark can broadcast a small batch
    and avoid shuffling the history.
    """
    keys_df = materialize(_dedup_keys(lines).distinct(), "arrived")
    return (
        history_df.filter(batch_month_filter(keys_df))
        .join(keys_df, "digest", "left_semi")
        .select("digest")
    )
