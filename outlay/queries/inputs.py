"""Input readers shared by the named queries.

``data_dir`` is a directory of input tables. Queries can also read the extracts or the warehouse
from the output directory of a previous load.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from outlay.operators.cleaning import clean_staging
from outlay.operators.screening import BlockedNames
from outlay.operators.staging import union_extracts
from outlay.operators.star import FACTS, StarSchema
from outlay.plans.blocklists import Blocklists
from outlay.plans.staging import CLEAN_STAGING, read_loaded_lines
from outlay.sources.output import OutputFolder
from outlay.sources.scratch import scratch_path
from outlay.sources.tables import read_extracts, read_table, spread


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payment lines from all extracts."""
    if CLEAN_STAGING in (folder := OutputFolder(spark, data_dir)):
        return read_loaded_lines(folder)
    return union_extracts(read_extracts(spark, data_dir))


def read_staged_for_loading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged lines, repartitioned for jobs that convert and write every column."""
    return spread(read_staged(spark, data_dir))


def corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the publishers' corrected extracts, each a full replacement of the original."""
    return spread(read_table(spark, data_dir, "corrected_extracts"))


def read_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the non-blank staged lines and add their typed columns."""
    return clean_staging(read_staged(spark, data_dir))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered CSV files, one row per delivery."""
    return spread(read_table(spark, data_dir, "extract_files"), by="delivery_id")


def read_blocklists(spark: SparkSession, data_dir: str) -> Blocklists:
    """Read the XML blocklists and the manually entered name blocklist."""
    read_input = partial(read_table, spark, data_dir)
    return Blocklists(read_input("blocklist_xml"), read_input("blocklist_names"))


def barred_names(spark: SparkSession, data_dir: str) -> BlockedNames:
    """Return the blocked supplier names from both the XML and name blocklists."""
    return read_blocklists(spark, data_dir).barred_names()


def warehouse(spark: SparkSession, data_dir: str) -> StarSchema:
    """Return the star schema stored in ``data_dir``."""
    if FACTS in (folder := OutputFolder(spark, data_dir)):
        return StarSchema(folder.table)
    return StarSchema(partial(read_table, spark, data_dir))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, defaulting to a temporary path in the cluster's shared directory."""
    return output or scratch_path(spark, "output")
