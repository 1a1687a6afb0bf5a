"""Parse delivered CSV files, stored as one binary value per row, into staging rows.

Spark's CSV reader maps columns by position and supports one encoding per read, but column order
and encoding vary between deliveries. Files are instead decoded, split and mapped to their own
header with built-in expressions, so any mix of layouts can be read in a single pass.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.functions.evaluation import evaluate_once
from outlay.functions.text import column_name, decode_text
from outlay.schemas import LINE_COLUMNS, REQUIRED_COLUMNS
from outlay.sources.scratch import materialize
from outlay.sources.tables import file_stream

IMPORTED_COLUMNS = ("delivery_id", *LINE_COLUMNS, "source_file")
QUARANTINE_COLUMNS = (
    "delivery_id",
    "source_file",
    "record_number",
    "reason",
    "record_text",
)
# The header validation result for a delivery.
HEADER_VALIDATION_COLUMNS = (
    "delivery_id",
    "file_name",
    "published_at",
    "accepted",
    "header_fields",
    "missing_columns",
    "rejection",
)
RECORD_COLUMNS = (
    *HEADER_VALIDATION_COLUMNS,
    "positions",
    "is_large",
    "record_number",
    "record",
)

# Records from files above this size are repartitioned across tasks in blocks.
LARGE_FILE_BYTES = 8 * 2**20
_RECORDS_PER_BLOCK = 1000

# RFC 4180. Quotes are special only around a whole field, so a stray one affects at most one record.
# Atomic groups and possessive quantifiers prevent backtracking and recursion in the regex engine.
# Runs of characters use atomic groups, which Java matches several times faster.
_QUOTED_TEXT = r'(?>[^"]*)(?>""[^"]*)*+'
_QUOTED_FIELD = rf'(?<![^,\n])"{_QUOTED_TEXT}"(?=,|\r?\n|\z)'
_PLAIN_TEXT = r'(?>[^"\r\n]*)'
_RECORD_TEXT = rf'{_PLAIN_TEXT}(?:(?>{_QUOTED_FIELD}|"|\r(?!\n)){_PLAIN_TEXT})*+'
_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_RECORD_TEXT})"
_VALUE_BEFORE_COMMA = (
    rf'\G(?:"(?={_QUOTED_TEXT}",))?+((?<="){_QUOTED_TEXT}|(?>[^,]*))"?,'
)


def read_delivered_files(
    spark: SparkSession, path: str, encoding: str | None = None
) -> DataFrame:
    """Read CSV files as deliveries, using each file's modification time as ``published_at``."""
    return _as_deliveries(
        spark.read.load(path, "binaryFile", recursiveFileLookup=True), encoding
    )


def stream_delivered_files(
    spark: SparkSession, path: str, encoding: str | None = None
) -> DataFrame:
    """Stream CSV deliveries. Spark reads each path once, so a redelivery needs a new subfolder."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files = file_stream(spark).load(
        path, "binaryFile", schema, recursiveFileLookup=True
    )
    return _as_deliveries(files, encoding)


def _as_deliveries(files: DataFrame, encoding: str | None) -> DataFrame:
    return files.select(
        F.xxhash64("path", "modificationTime", "length").alias("delivery_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("published_at"),
        F.lit(encoding).cast("string").alias("file_encoding"),
        F.col("content").alias("file_bytes"),
    )


def _split_fields(record: Column | str) -> Column:
    """Split a record into fields, stripping outer quotes but leaving inner quotes escaped."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_VALUE_BEFORE_COMMA)
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Add ``text``, ``header`` (column names) and the header validation columns."""
    first_record = F.col("first_record")
    header = F.when(
        first_record != "", F.transform(_split_fields(first_record), column_name)
    )
    known_columns = F.lit(list(LINE_COLUMNS))
    missing = F.array_except(F.lit(list(REQUIRED_COLUMNS)), "header")
    duplicates = F.filter(
        known_columns,
        lambda name: F.size("header") - F.size(F.array_remove("header", name)) > 1,
    )

    def format_error(prefix: str, columns: Column) -> Column:
        message = F.concat(F.lit(prefix), F.array_join(columns, ", "))
        return F.when(F.size(columns) > 0, message)

    return (
        files.withColumn(
            "text", decode_text(F.col("file_bytes"), F.col("file_encoding"))
        )
        .withColumn("first_record", F.regexp_extract("text", _RECORD, 1))
        .withColumn("header", evaluate_once(F.coalesce(header, F.array())))
        .withColumns(
            {
                "header_fields": F.size("header"),
                "missing_columns": F.array_join(
                    F.array_except(known_columns, "header"), ","
                ),
                "rejection": F.coalesce(
                    format_error("header lacks ", missing),
                    format_error("header repeats ", duplicates),
                ),
            }
        )
        .withColumn("accepted", F.isnull("rejection"))
    )


def validate_headers(files: DataFrame) -> DataFrame:
    """Return one row per delivery with its header validation result.

    A file is accepted if its header has all required columns and no duplicate known columns.
    """
    return _with_header(files).select(*HEADER_VALIDATION_COLUMNS)


def split_records(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Split files into one row per record, with the header as record 0.

    A file with no records yields one null record. This is the only step that reads the raw bytes.
    It flags data records from large files with ``is_large``, so that expensive field parsing can
    be deferred to other tasks.
    """
    positions = F.transform(
        F.lit(list(LINE_COLUMNS)),
        lambda name: (F.array_position("header", name) - 1).cast("int"),
    )
    with_positions = _with_header(files).select(
        *HEADER_VALIDATION_COLUMNS,
        positions.alias("positions"),
        F.length("file_bytes").alias("size"),
        "text",
    )
    records = F.posexplode_outer(F.regexp_extract_all("text", F.lit(_RECORD)))
    is_large = (F.col("size") > large_file_bytes) & ~is_header()
    exploded = with_positions.select("*", records.alias("record_number", "record"))
    return exploded.withColumn("is_large", is_large).select(*RECORD_COLUMNS)


def is_header() -> Column:
    """Check whether a ``split_records`` row is a header or the placeholder for an empty file."""
    return F.zeroifnull("record_number") == 0


def field_count(record: Column | str) -> Column:
    """Return the number of fields in a record, or null if the record is null."""
    return F.array_size(_split_fields(record))


def repartition_large_files(records: DataFrame) -> DataFrame:
    """Repartition materialized records from large files in blocks, without shuffling the rest."""
    block_id = F.floor(F.col("record_number") / _RECORDS_PER_BLOCK)
    repartitioned = records.filter("is_large").repartition("delivery_id", block_id)
    return records.filter("NOT is_large").unionByName(repartitioned)


def parse_records(records: DataFrame, put_off_large: bool = False) -> DataFrame:
    """Parse accepted deliveries' records, keeping a validation row (``is_header``) per delivery.

    ``reason`` is set for rejected headers and for records whose field count differs from the
    header's. Empty values become null; nothing is trimmed. With ``put_off_large``, records from
    large files pass through unparsed. Only these deferred records remain flagged ``is_large``.
    """
    is_deferred = F.col("is_large") & F.lit(put_off_large)
    records = records.filter(is_header() | F.col("accepted")).withColumn(
        "values", evaluate_once(F.when(~is_deferred, _split_fields("record")))
    )
    field_count_error = F.when(
        F.array_size("values") != F.col("header_fields"),
        F.format_string(
            "expected %d fields, found %d", "header_fields", F.size("values")
        ),
    )
    parsed = records.select(
        *HEADER_VALIDATION_COLUMNS,
        is_deferred.alias("is_large"),
        *(
            F.when(is_deferred, F.col(name)).alias(name)
            for name in ("positions", "record")
        ),
        is_header().alias("is_header"),
        *(
            F.get("values", F.get("positions", index)).alias(name)
            for index, name in enumerate(LINE_COLUMNS)
        ),
        F.col("file_name").alias("source_file"),
        "record_number",
        F.coalesce("rejection", field_count_error).alias("reason"),
        F.col("record").alias("record_text"),
    )
    unescaped = {
        name: F.when(F.col(name) != "", F.replace(name, F.lit('""'), F.lit('"')))
        for name in LINE_COLUMNS
    }
    rejected_record_text = F.when(F.col("reason").isNotNull(), F.col("record_text"))
    return parsed.withColumns({**unescaped, "record_text": rejected_record_text})


def parse_deliveries(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Parse deliveries, returning both valid rows (null ``reason``) and rows to quarantine."""
    records = materialize(split_records(files, large_file_bytes), "records")
    return parse_records(repartition_large_files(records)).filter(
        "NOT (is_header AND accepted)"
    )


def imported_rows(files: DataFrame) -> DataFrame:
    """Return valid records from accepted deliveries as staging rows with their ``delivery_id``."""
    return (
        parse_deliveries(files)
        .filter(F.col("reason").isNull())
        .select(*IMPORTED_COLUMNS)
    )
