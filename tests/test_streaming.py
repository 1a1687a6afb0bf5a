"""Test that streaming results match batch results regardless of micro-batching and restarts."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from outlay import Blocklists, OutputFolder, StarSchema
from outlay.audits.warehouse import check_keys
from outlay.queries import inputs, streams
from outlay.queries.catalog import discover_queries
from outlay.schemas import TABLES
from outlay.sources.tables import stream_table
from outlay.streaming import ingest, totals
from tests import awkward
from tests.compare import assert_same_as_sql, sort_rows, get_reference_sql
from tests.faults import stop_at_batch

STREAMED_TABLES = ("payment_extracts", "payment_extracts_short", "extract_files")
parametrize_streams = pytest.mark.parametrize(
    "name", [name for name in discover_queries() if name.startswith("stream_")]
)


class StreamSimulator:
    """Simulate a file source by writing the streamed tables in batches of randomly ordered rows."""

    def __init__(self, folder: Path, instalments: int):
        self.folder = folder
        self.instalments = instalments
        self.arrived = 0
        self.rows = awkward.tables()
        for table in TABLES:
            random.Random(9).shuffle(self.rows[table])
            if table not in STREAMED_TABLES:
                awkward.write_file(folder / f"{table}.parquet", table, self.rows[table])

    def next(self) -> str:
        for table in STREAMED_TABLES:
            path = self.folder / f"{table}.parquet" / f"{self.arrived}.parquet"
            awkward.write_file(
                path, table, self.rows[table][self.arrived :: self.instalments]
            )
        self.arrived += 1
        return str(self.folder)


@parametrize_streams
def test_output_is_exactly_once_with_failures_before_and_after_publish(
    spark, awkward_dir, tmp_path, output, monkeypatch, name
):
    for module in (ingest, totals):
        monkeypatch.setattr(module, "MAX_FOLDERS", 2)
    run_stream = getattr(streams, name)
    simulator = StreamSimulator(tmp_path / "arriving", instalments=3)
    run_stream(spark, simulator.next(), output)
    data_dir = simulator.next()
    for after_publish in (False, True):
        with stop_at_batch(1, after_publish), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            run_stream(spark, data_dir, output)
    assert_same_as_sql(
        run_stream(spark, simulator.next(), output),
        get_reference_sql(name),
        awkward_dir,
    )


@parametrize_streams
def test_stream_creates_tables_before_data_arrives(spark, empty_dir, tmp_path, name):
    for table in TABLES:
        if table in STREAMED_TABLES:
            (tmp_path / f"{table}.parquet").mkdir()
        else:
            awkward.write_file(tmp_path / f"{table}.parquet", table, [])
    assert_same_as_sql(
        getattr(streams, name)(spark, str(tmp_path)), get_reference_sql(name), empty_dir
    )


def test_stream_compacts_micro_batch_folders(spark, tmp_path, output, monkeypatch):
    monkeypatch.setattr(ingest, "MAX_FOLDERS", 2)
    simulator = StreamSimulator(tmp_path / "arriving", instalments=3)
    for _ in range(3):
        streams.stream_clean_and_screen(spark, simulator.next(), output)
    assert len(OutputFolder(spark, output).folders("clean_staging")) == 1


def test_dimension_members_are_not_duplicated_across_batches(
    spark, awkward_dir, tmp_path, output
):
    simulator = StreamSimulator(tmp_path / "arriving", instalments=2)
    for _ in range(2):
        streams.stream_warehouse_merge(spark, simulator.next(), output)
    audit_columns = [
        "dimension",
        "null_keys",
        "repeated_keys",
        "repeated_values",
        "orphan_facts",
    ]
    batch_audit_df = check_keys(inputs.warehouse(spark, awkward_dir))
    stream_audit_df = check_keys(StarSchema(OutputFolder(spark, output).table))
    assert sort_rows(stream_audit_df.select(audit_columns)) == sort_rows(
        batch_audit_df.select(audit_columns)
    )


def test_running_stream_updates_top_supplier_after_credit(spark, tmp_path, output):
    def ingest_and_get_ranking(file_name, *payments):
        columns = ("date_of_payment", "supplier", "amount")
        rows = [
            dict(zip(columns, payment), source_file=file_name) for payment in payments
        ]
        awkward.write_file(tmp_path / file_name, "payment_extracts", rows)
        (tmp_path / file_name).rename(tmp_path / "payment_extracts.parquet" / file_name)
        query.processAllAvailable()
        return sort_rows(OutputFolder(spark, output).table(totals.SUPPLIER_RANKING))

    (tmp_path / "payment_extracts.parquet").mkdir()
    stream_df = stream_table(spark, str(tmp_path), "payment_extracts")
    query = totals.track_top_suppliers(
        stream_df, Blocklists(), output, k=1, every="100 milliseconds"
    )
    try:
        first_batch = [
            ("1-7-2015", "Elm", "90"),
            ("2-7-2015", "Oak", "50"),
            ("1-8-2015", "Elm", "5"),
        ]
        assert ingest_and_get_ranking("a", *first_batch) == [
            ("2015-07", "elm", 90, 1),
            ("2015-08", "elm", 5, 1),
        ]
        ranking_after_credit = [("2015-07", "oak", 50, 1), ("2015-08", "elm", 5, 1)]
        assert (
            ingest_and_get_ranking("b", ("9-7-2015", "ELM", "-60"))
            == ranking_after_credit
        )
        assert (
            ingest_and_get_ranking("c", ("undated", "Elm", "1000"))
            == ranking_after_credit
        )
    finally:
        query.stop()


def test_stream_rejects_existing_tables_without_checkpoint(
    spark, awkward_dir, tmp_path, output
):
    streams.stream_distinct_lines(spark, awkward_dir, output)
    output_copy = shutil.copytree(
        output, tmp_path / "moved", ignore=shutil.ignore_patterns("_check*")
    )
    with pytest.raises(StreamingQueryException, match="not the checkpoint"):
        streams.stream_distinct_lines(spark, awkward_dir, str(output_copy))


def test_stream_cleans_up_intermediate_tables(spark, awkward_dir, output):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    streams.stream_warehouse_merge(spark, awkward_dir, output)
    assert set(checkpoint_dir.rglob("*.parquet")) == files_before


def test_stream_leaves_session_state_unchanged(spark, awkward_dir):
    conf_before = spark.conf.getAll
    streams.stream_distinct_lines(spark, awkward_dir)
    assert spark.conf.getAll == conf_before
    assert not spark.streams.active
