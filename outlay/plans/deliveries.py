"""Import delivered CSV files and update staging when a file is redelivered.

``imported_rows`` is the append-only history of all valid records from every delivery.
``current_staging`` holds only the latest version of each file and feeds downstream steps.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.operators.versions import current_deliveries
from outlay.plans.maintenance import delete_rows
from outlay.session import run_concurrently
from outlay.sources.csv_deliveries import (
    IMPORTED_COLUMNS,
    LARGE_FILE_BYTES,
    QUARANTINE_COLUMNS,
    RECORD_COLUMNS,
    HEADER_VALIDATION_COLUMNS,
    split_records,
    repartition_large_files,
    parse_records,
)
from outlay.sources.output import Load
from outlay.sources.scratch import materialize_with_count

log = logging.getLogger(__name__)

IMPORTED_ROWS = "imported_rows"
QUARANTINE = "quarantine"
DELIVERIES = "deliveries"
CURRENT_DELIVERIES = "current_deliveries"
CURRENT_STAGING = "current_staging"
# Intermediate tables, written with the rows to avoid a second pass over the files. Not published.
_HEADERS, _UNPARSED = "headers", "unparsed"


def import_deliveries(
    load: Load, files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> None:
    """Import new deliveries and update ``current_staging`` if it exists.

    Rejected files and records are quarantined with a reason. Deliveries may arrive in any order,
    in any batches and more than once. File contents are read once: small files are parsed inline,
    while records from large files are written out, repartitioned and parsed in parallel.
    """
    if DELIVERIES in load:
        files = files.join(load.table(DELIVERIES), "delivery_id", "left_anti")
    outputs = _route_parsed_records(
        load, parse_records(split_records(files, large_file_bytes), put_off_large=True)
    )
    if load.rows_added[_UNPARSED]:
        _route_parsed_records(
            load, parse_records(repartition_large_files(outputs[_UNPARSED]))
        )
    headers = outputs[_HEADERS]
    load.forget(_HEADERS, _UNPARSED)
    run_concurrently(
        load.spark,
        lambda: load.append(
            QUARANTINE, headers.filter("NOT accepted").select(*QUARANTINE_COLUMNS)
        ),
        lambda: load.append(DELIVERIES, headers.select(*HEADER_VALIDATION_COLUMNS)),
    )
    if quarantined_count := load.rows_added[QUARANTINE]:
        log.warning(
            "Quarantined %d file(s) and record(s) in %s", quarantined_count, load.path
        )
    if CURRENT_STAGING in load:
        _replace_versions(load, load.added(IMPORTED_ROWS))


def upsert_deliveries(load: Load, files: DataFrame) -> DataFrame:
    """Import deliveries and return ``current_staging`` with the latest version of each file.

    ``current_deliveries`` tracks those versions. Existing staging folders are rewritten only if
    they contain a superseded version.
    """
    import_deliveries(load, files)
    if CURRENT_STAGING not in load:
        _replace_versions(load, load.table(IMPORTED_ROWS))
    return load.table(CURRENT_STAGING)


def _route_parsed_records(load: Load, parsed: DataFrame) -> dict[str, DataFrame]:
    destination = (
        F.when(F.col("is_header"), _HEADERS)
        .when(F.col("is_large"), _UNPARSED)
        .when(F.isnull("reason"), IMPORTED_ROWS)
        .otherwise(QUARANTINE)
    )
    table_columns = {
        IMPORTED_ROWS: IMPORTED_COLUMNS,
        QUARANTINE: QUARANTINE_COLUMNS,
        _HEADERS: parsed.columns,
        _UNPARSED: RECORD_COLUMNS,
    }
    return load.route(parsed, destination, table_columns)


def _replace_versions(load: Load, incoming: DataFrame) -> None:
    """Delete superseded versions from staging and append the ``incoming`` rows that are current."""
    previous = load.table(CURRENT_DELIVERIES) if CURRENT_STAGING in load else None
    latest = load.replace(
        CURRENT_DELIVERIES, current_deliveries(load.table(DELIVERIES))
    )
    if previous is not None:
        superseded = previous.join(latest, "delivery_id", "left_anti").select(
            "delivery_id"
        )
        superseded, superseded_count = materialize_with_count(superseded, "replaced")
        if superseded_count:
            delete_rows(load, CURRENT_STAGING, superseded)
        latest = latest.join(previous, "delivery_id", "left_anti")
    load.append(CURRENT_STAGING, incoming.join(latest, "delivery_id", "left_semi"))
