"""Build a warehouse directly from CSV and XML files in storage."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from outlay.functions.text import UTF_8
from outlay.operators.staging import union_all
from outlay.operators.star import StarSchema
from outlay.plans.blocklists import Blocklists
from outlay.plans.warehouse import load_warehouse
from outlay.sources.monthly_csv import scan_monthly_csv
from outlay.sources.output import new_load
from outlay.sources.typed_lists import blocklist_from_names
from outlay.sources.xml_lists import read_xml_lists


def collect_blocklists(
    spark: SparkSession,
    xml_paths: Sequence[str] = (),
    manual_lists: Iterable[DataFrame] = (),
    names: Iterable[str] = (),
) -> Blocklists:
    """Read the XML blocklists and combine ``manual_lists`` and ``names`` into one name list."""
    return Blocklists(
        xml_documents=read_xml_lists(spark, list(xml_paths)) if xml_paths else None,
        typed_names=union_all([blocklist_from_names(spark, names), *manual_lists]),
    )


def load_loose_files(
    spark: SparkSession,
    csv_paths: Iterable[str],
    output_path: str,
    xml_paths: Sequence[str] = (),
    manual_lists: Iterable[DataFrame] = (),
    names: Iterable[str] = (),
    encoding: str = UTF_8,
) -> StarSchema:
    """Build and publish a new warehouse, recording the source file of each fact.

    Files under each CSV path must share a layout. Malformed XML files are reported by path and
    skipped.
    """
    staged = scan_monthly_csv(spark, csv_paths, encoding)
    with new_load(spark, output_path) as load:
        return load_warehouse(
            load, staged, collect_blocklists(spark, xml_paths, manual_lists, names)
        )
