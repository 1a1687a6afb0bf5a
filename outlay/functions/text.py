"""Text decoding and header normalization for source files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8, LATIN_1 = "UTF-8", "ISO-8859-1"
BYTE_ORDER_MARK = "\ufeff"


def decode_text(content: Column, encoding: Column) -> Column:
    """Decode as Latin-1 if specified, else as UTF-8 with no BOM and U+FFFD for invalid bytes."""
    has_bom = F.substring(content, 1, 3) == F.lit(BYTE_ORDER_MARK.encode())
    without_bom = F.when(has_bom, F.substr(content, F.lit(4))).otherwise(content)
    utf_8 = F.make_valid_utf8(without_bom.cast("string"))
    return F.when(encoding == LATIN_1, F.decode(content, LATIN_1)).otherwise(utf_8)


def column_name(heading: Column) -> Column:
    """Normalize a header to a column name, e.g. ``DATE OF PAYMENT `` to ``date_of_payment``."""
    return F.replace(F.lower(F.trim(heading)), F.lit(" "), F.lit("_"))
