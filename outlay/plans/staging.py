"""Write the raw, cleaned and screened staging tables."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.errors import DataQualityError, OutputFolderError
from outlay.operators.cleaning import NameMask, clean_staging, is_blank
from outlay.operators.screening import (
    BLANK,
    KEPT,
    NAME_LIST,
    UNDECIDED,
    XML_LIST,
    BlockedNames,
    clean_and_screen,
    clean_and_prescreen,
)
from outlay.operators.staging import union_all, union_extracts
from outlay.operators.star import FACTS
from outlay.plans.blocklists import Blocklists, load_blocklists
from outlay.sources.output import Load, OutputFolder

log = logging.getLogger(__name__)

RAW_STAGING = "staging"
CLEAN_STAGING = "clean_staging"
CONVERSION_FAILURES = "conversion_failures"
# Target table for each screening outcome.
SCREENED_TABLES = {
    KEPT: CLEAN_STAGING,
    XML_LIST: "barred_by_xml_list",
    NAME_LIST: "barred_by_name_list",
    BLANK: "blank_lines",
}
_PRESCREENED_TABLES = SCREENED_TABLES | {UNDECIDED: "undecided_lines"}


def load_staging(
    load: Load, extracts: Iterable[DataFrame], append: bool = False
) -> DataFrame:
    """Union raw extracts of any schema, then overwrite or append to the staging table."""
    write = load.append if append else load.replace
    write(RAW_STAGING, union_extracts(extracts))
    return load.table(RAW_STAGING)


def write_clean_staging(
    load: Load, staged: DataFrame, mask: NameMask = NameMask()
) -> DataFrame:
    """Write the cleaned staging table and validate that no blank rows remain."""
    if SCREENED_TABLES[BLANK] in load:
        raise OutputFolderError(
            f"Unscreened lines cannot replace the screened ones in {load.path}"
        )
    cleaned = load.replace(CLEAN_STAGING, clean_staging(staged, mask))
    if cleaned.filter(is_blank()).count():
        raise DataQualityError("Blank rows are left after cleaning")
    return cleaned


def append_screened(
    load: Load, staged: DataFrame, blocked: BlockedNames, mask: NameMask = NameMask()
) -> dict[str, DataFrame]:
    """Clean and append rows to cleaned staging, routing blank and blocked rows to separate tables.

    This is the load's only scan of its input. If the blocklists are too large to broadcast, only
    candidate matches are shuffled for the join. Returns the written rows keyed by outcome.
    """
    written = []
    if blocked.would_shuffle(staged):
        written.append(
            _route_lines(
                load, clean_and_prescreen(staged, blocked, mask), _PRESCREENED_TABLES
            )
        )
        staged = written[0][UNDECIDED].select(*staged.columns)
        load.forget(_PRESCREENED_TABLES[UNDECIDED])
    written.append(
        _route_lines(load, clean_and_screen(staged, blocked, mask), SCREENED_TABLES)
    )
    counts = {name: load.rows_added[name] for name in SCREENED_TABLES.values()}
    log.info("Lines kept and removed: %s", counts)
    return {
        outcome: union_all(routed[outcome] for routed in written)
        for outcome in SCREENED_TABLES
    }


def _route_lines(
    load: Load, df: DataFrame, tables: Mapping[str, str]
) -> dict[str, DataFrame]:
    destinations = F.map_from_arrays(F.lit([*tables]), F.lit([*tables.values()]))
    columns = dict.fromkeys(tables.values(), df.columns)
    written = load.route(df, destinations[F.col("outcome")], columns)
    return {outcome: written[table] for outcome, table in tables.items()}


def read_loaded_lines(folder: OutputFolder) -> DataFrame:
    """Return all raw rows ingested into an output folder, regardless of screening outcome."""
    return union_extracts(
        folder.table(name) for name in SCREENED_TABLES.values() if name in folder
    )


def purge_staging(
    load: Load, staged: DataFrame, blocklists: Blocklists, mask: NameMask = NameMask()
) -> DataFrame:
    """Write cleaned staging without blocked suppliers and validate that none remain."""
    if FACTS in load:
        raise OutputFolderError(
            f"New staging tables would not fit the facts in {load.path}"
        )
    load.forget(*SCREENED_TABLES.values())
    blocked = load_blocklists(load, blocklists)
    screened = append_screened(load, staged, blocked, mask)[KEPT]
    suppliers = screened.select("supplier").distinct()
    if (
        violation := blocked.with_outcome(suppliers)
        .filter(F.col("outcome") != KEPT)
        .first()
    ):
        raise DataQualityError(
            f"The barred supplier {violation.supplier!r} is left after the purge"
        )
    return screened


def append_conversion_failures(load: Load, cleaned: DataFrame) -> None:
    """Record rows whose date or amount failed to parse. These rows are still loaded."""
    failures = cleaned.filter(F.isnull("clean_date") | F.isnull("clean_amount"))
    raw_columns = ("source_file", "transaction_number", "date_of_payment", "amount")
    load.append(
        CONVERSION_FAILURES, failures.select(*raw_columns, "clean_date", "clean_amount")
    )
