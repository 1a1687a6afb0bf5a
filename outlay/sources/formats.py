"""File formats for tables and exports, configured for lossless round trips.

Exports are written in parallel. If the DataFrame is sorted, reading the part files in file name
order preserves its row order.
"""

from uuid import uuid4

PARQUET = "parquet"
# With a header and RFC 4180 quoting. Null is an empty field and an empty string is "".
CSV = "csv"
# JSON Lines: one compact document per row, with null fields omitted.
JSON = "json"

_OPTIONS = {
    PARQUET: {},
    # Spark's defaults would escape quotes with backslashes and trim surrounding whitespace.
    CSV: {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    JSON: {"encoding": "UTF-8", "lineSep": "\n", "ignoreNullFields": "true"},
}


def write_options(format: str) -> dict[str, str]:
    """Return the ``DataFrameWriter`` options for a format."""
    return dict(_OPTIONS[format])


def read_options(format: str) -> dict[str, str]:
    """Return the ``DataFrameReader`` options for a format."""
    options = write_options(format)
    if format == CSV:
        # Use a null sentinel that cannot occur in the data; otherwise Spark reads "" as null too.
        options.update(multiLine="true", mode="FAILFAST", nullValue=uuid4().hex)
    return options
