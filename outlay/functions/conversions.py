"""Parse source strings into typed values. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from outlay.functions.names import remove_characters
from outlay.schemas import AMOUNT

# Characters stripped from amounts: pound sign, thousands separator and straight double quote.
AMOUNT_DECORATION = '£,"'

_DAY_FIRST_DATE = r"\A *([0-9]{1,2})[-/.]([0-9]{1,2})[-/.](?!0000)([0-9]{4}) *\z"
# Fast path: most dates are ten characters long, and substring is much cheaper than regexp_replace.
_FIXED_WIDTH_DATE = r"\A[0-9][0-9][-/.][0-9][0-9][-/.][1-9][0-9][0-9][0-9]\z"
_PLAIN_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"


def parse_date(text: Column | str) -> Column:
    """Parse a day, month and four-digit year separated by ``-``, ``/`` or ``.``.

    Two-digit years, year-first formats and trailing times are ambiguous, so they return null.
    """
    day = F.substring(text, 1, 2)
    month = F.substring(text, 4, 2)
    year = F.substring(text, 7, 4)
    year_first = F.regexp_replace(text, _DAY_FIRST_DATE, "$3-$2-$1")
    return (
        F.when(
            F.rlike(text, F.lit(_FIXED_WIDTH_DATE)), F.concat_ws("-", year, month, day)
        )
        .when(F.rlike(text, F.lit(_DAY_FIRST_DATE)), year_first)
        .try_cast("date")
    )


def parse_amount(text: Column | str) -> Column:
    """Parse an amount in pounds, rounding half away from zero to the nearest penny.

    Unlike a plain cast, this rejects scientific notation, which means a spreadsheet lost precision.
    """
    cleaned = F.trim(remove_characters(text, AMOUNT_DECORATION))
    return F.when(cleaned.rlike(_PLAIN_DECIMAL), cleaned.try_cast(AMOUNT))
