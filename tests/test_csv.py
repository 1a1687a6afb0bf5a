"""Tests for CSV ingestion. All input files, including the corrupted ones, are synthetic."""

import csv
import io
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from outlay import new_load
from outlay.audits.deliveries import audit_delivered_files, build_delivery_calendar
from outlay.errors import DataQualityError
from outlay.plans.deliveries import import_deliveries
from outlay.schemas import LINE_COLUMNS, REQUIRED_COLUMNS, STAGING, TABLES
from outlay.session import session_settings
from outlay.sources.csv_deliveries import imported_rows, parse_deliveries
from outlay.sources.monthly_csv import scan_monthly_csv
from outlay.sources.tables import read_table
from tests.awkward import csv_text, random_payment_line
from tests.compare import sort_rows, collect_rows

HEADER = ",".join(REQUIRED_COLUMNS)

parametrize_read_modes = pytest.mark.parametrize(
    "way", [{}, {"multi_line": False}], ids=["whole files", "single lines"]
)


def deliveries(spark, *file_contents):
    delivered_at = datetime(2017, 1, 1, tzinfo=UTC)
    rows = [
        (i, "a.csv", delivered_at, None, text.encode())
        for i, text in enumerate(file_contents)
    ]
    return spark.createDataFrame(rows, TABLES["extract_files"])


def reference_import(delivery):
    encoding = "latin-1" if delivery.file_encoding == "ISO-8859-1" else "utf-8-sig"
    buffer = io.StringIO(delivery.file_bytes.decode(encoding, "replace"), newline="")
    raw_header, *records = [record for record in csv.reader(buffer) if record] or [[]]
    header = [name.strip(" ").lower().replace(" ", "_") for name in raw_header]
    if set(REQUIRED_COLUMNS) - set(header) or max(map(header.count, LINE_COLUMNS)) > 1:
        return
    for record in records:
        if len(record) == len(header):
            values = map(dict(zip(header, record)).get, LINE_COLUMNS)
            yield delivery.delivery_id, *(
                value or None for value in values
            ), delivery.file_name


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_delivery_parsing_matches_python_csv_module(spark, request, tables):
    files_df = read_table(spark, request.getfixturevalue(tables), "extract_files")
    expected = [
        row for delivery in files_df.collect() for row in reference_import(delivery)
    ]
    assert len(expected) > 100
    assert sort_rows(imported_rows(files_df)) == sort_rows(expected)


def test_repartitioning_large_files_preserves_results(spark, awkward_dir, tmp_path):
    files_df = read_table(spark, awkward_dir, "extract_files")
    assert sort_rows(parse_deliveries(files_df, large_file_bytes=1500)) == sort_rows(
        parse_deliveries(files_df)
    )
    assert sort_rows(
        audit_delivered_files(files_df, large_file_bytes=1500)
    ) == sort_rows(audit_delivered_files(files_df))

    def run_import(large_file_bytes):
        with new_load(spark, str(tmp_path / str(large_file_bytes))) as load:
            import_deliveries(load, files_df, large_file_bytes)
        return {name: sort_rows(load.table(name)) for name in load.row_counts()}

    assert run_import(1500) == run_import(10**9)


def test_early_delivery_is_received_without_marking_other_senders_missing(spark):
    def make_delivery(delivery_id, file_name, *date_parts):
        return (
            delivery_id,
            file_name,
            datetime(*date_parts, tzinfo=UTC),
            None,
            HEADER.encode(),
        )

    rows = [
        make_delivery(1, "a_2016-11.csv", 2016, 10, 31),
        make_delivery(2, "b_2016-12.csv", 2017, 1, 2),
        make_delivery(3, "b_2061-12.csv", 2017, 1, 2),
    ]
    calendar_df = build_delivery_calendar(
        spark.createDataFrame(rows, TABLES["extract_files"])
    )
    assert sort_rows(calendar_df.drop("days_after_month")) == [
        ("a", "2016-11", "received", 1),
        ("a", "2016-12", "missing", 0),
        ("b", "2016-12", "received", 1),
        ("b", "2061-12", "received", 1),
    ]


def test_large_file_is_parsed_across_multiple_partitions(spark):
    records = "".join(f"{i},{i**5}" + "," * 10 + "\n" for i in range(120_000))
    parsed_df = parse_deliveries(
        deliveries(spark, f"{HEADER}\n{records}"), large_file_bytes=1000
    )
    partition_counts = parsed_df.groupBy(F.spark_partition_id()).count().collect()
    assert len(partition_counts) > 1
    assert sum(row["count"] for row in partition_counts) == 120_000


def test_long_quoted_field_is_not_truncated(spark):
    description = 'say "no",\r\n' * 100_000
    imported_df = imported_rows(
        deliveries(spark, csv_text([{"description": description}]))
    )
    assert collect_rows(imported_df.select("description")) == [(description,)]


def test_unmatched_quote_does_not_consume_following_records(spark):
    empty_fields = "," * 11
    imported_df = imported_rows(
        deliveries(
            spark,
            f'{HEADER}\n5" pipe{empty_fields}\nnext{empty_fields}\n"open{empty_fields}\n',
        )
    )
    assert sort_rows(imported_df.select("department")) == [
        ('"open',),
        ('5" pipe',),
        ("next",),
    ]


def test_quarantine_records_raw_text_and_reason(spark):
    header_without_amount = HEADER.replace(",amount", "")
    files_df = deliveries(
        spark,
        f"{HEADER}\n\nTotal,12\n",
        f"{header_without_amount}\nx",
        f"{HEADER},Amount ",
        "",
    )
    actual = sort_rows(
        parse_deliveries(files_df).select("delivery_id", "reason", "record_text")
    )
    assert actual == [
        (0, "expected 12 fields, found 2", "Total,12"),
        (1, "header lacks amount", header_without_amount),
        (2, "header repeats amount", f"{HEADER},Amount "),
        (3, f"header lacks {', '.join(REQUIRED_COLUMNS)}", None),
    ]


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1", "iso-8859-1"])
@parametrize_read_modes
def test_monthly_files_with_different_layouts_align_to_staging_schema(
    spark, tmp_path, encoding, way
):
    description = "two\nlines" if way.get("multi_line", True) else "back\\slash"
    record = {
        "supplier": ' "Café", Ltd ',
        "amount": "£1,000",
        "description": description,
    }
    july = tmp_path / "July 100%+.csv"
    august = tmp_path / "august.csv"
    write_encoding = "utf-8-sig" if encoding == "UTF-8" else encoding
    july.write_bytes(csv_text([record | {"project_code": "P1"}]).encode(write_encoding))
    august.write_bytes(csv_text([record], REQUIRED_COLUMNS[::-1]).encode(encoding))
    staged_df = scan_monthly_csv(spark, [str(july), str(august)], encoding, **way)
    assert staged_df.dtypes == [(name, "string") for name in STAGING.names]
    assert sort_rows(staged_df.select(*record, "project_code", "source_file")) == [
        (*record.values(), None, august.name),
        (*record.values(), "P1", july.name),
    ]


@parametrize_read_modes
def test_unmatched_quote_in_monthly_file_is_read_literally(spark, tmp_path, way):
    (tmp_path / "a.csv").write_text(f'{HEADER}\n12" pipe{"," * 11}\nnext{"," * 11}\n')
    staged_df = scan_monthly_csv(spark, [str(tmp_path)], **way)
    assert sort_rows(staged_df.select("department")) == [('12" pipe',), ("next",)]


@pytest.mark.parametrize("split_bytes", ["1500", "128m"])
def test_multiline_parsing_is_independent_of_split_size(spark, tmp_path, split_bytes):
    rng = random.Random(12)
    records = [random_payment_line(rng) for _ in range(400)]
    records[7]["description"] = 'longer than "a split"\n\n' * 500
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_bytes(("\r\n" + csv_text(records) + "\n").encode())
    # Line breaks inside a field are normalized to LF, regardless of the file's line endings.
    expected = [
        tuple(
            (record.get(column) or "").replace("\r\n", "\n") or None
            for column in LINE_COLUMNS
        )
        for record in records
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        staged_df = scan_monthly_csv(spark, [str(tmp_path)])
        assert sort_rows(staged_df) == sort_rows(
            (*row, name) for row in expected for name in ("a.csv", "b.csv")
        )


@parametrize_read_modes
def test_monthly_record_with_too_few_fields_raises(spark, tmp_path, way):
    (tmp_path / "a.csv").write_text(csv_text([{"amount": "1"}]) + "Total,1")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        scan_monthly_csv(spark, [str(tmp_path)], **way).collect()


@parametrize_read_modes
def test_monthly_file_with_mismatched_header_raises(spark, tmp_path, way):
    (tmp_path / "a.csv").write_text(csv_text([{"amount": "1"}]))
    (tmp_path / "b.csv").write_text(csv_text([{"amount": "1"}], LINE_COLUMNS[::-1]))
    with pytest.raises(Exception, match="Unexpected header|header does not conform"):
        scan_monthly_csv(spark, [str(tmp_path)], **way).collect()


def test_monthly_file_missing_required_column_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text(csv_text([], LINE_COLUMNS[1:]))
    with pytest.raises(DataQualityError, match="lacks department"):
        scan_monthly_csv(spark, [str(tmp_path)])
