"""Read monthly CSV extracts of any size with Spark's built-in parser.

Use this for well-formed files with known layouts. For files from many senders, where a malformed
file must not fail the job, see ``csv_deliveries``.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.errors import DataQualityError
from outlay.functions.text import UTF_8
from outlay.operators.staging import union_extracts
from outlay.schemas import REQUIRED_COLUMNS, text_schema

_RFC_4180 = {"header": True, "enforceSchema": False, "escape": '"', "mode": "FAILFAST"}


def tag_source_file(df: DataFrame) -> DataFrame:
    """Add a ``source_file`` column with each row's file name. ``df`` must be a file scan."""
    # The name is percent-encoded, and url_decode would turn a literal plus sign into a space.
    encoded_name = F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    return df.withColumn("source_file", F.url_decode(encoded_name))


def scan_monthly_csv(
    spark: SparkSession,
    paths: Iterable[str],
    encoding: str = UTF_8,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with headers into staging rows; each path is a file, folder or glob pattern.

    Layouts may differ between paths. Within a path, a mismatched header or field count fails the
    job. Each file is read by a single task. If no quoted field contains a line break, disable
    ``multi_line`` to split large files across tasks.
    """

    def read_path(path: str) -> DataFrame:
        reader = spark.read.options(
            encoding=encoding, multiLine=multi_line, **_RFC_4180
        )
        raw_names = reader.csv(path).columns
        names = [
            raw_name.strip(" ").lower().replace(" ", "_") for raw_name in raw_names
        ]
        if missing := [name for name in REQUIRED_COLUMNS if name not in names]:
            raise DataQualityError(f"The header of {path} lacks {', '.join(missing)}")
        return tag_source_file(reader.csv(path, text_schema(raw_names))).toDF(
            *names, "source_file"
        )

    return union_extracts(map(read_path, paths))
