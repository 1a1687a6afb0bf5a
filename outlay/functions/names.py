"""Name normalization for three levels of matching, from strictest to loosest.

Trimming removes only U+0020. Matching is always sensitive to accents and punctuation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that spreadsheets and copy-and-paste leave in names: space, tab and no-break space.
STRAY_SPACING = " \t\xa0"


def remove_characters(text: Column | str, characters: str) -> Column:
    """Remove the given characters; chained ``replace`` is faster than ``translate``."""
    for character in characters:
        text = F.replace(text, F.lit(character))
    return text


def trim_name(name: Column | str) -> Column:
    """Trim leading and trailing spaces, preserving tabs and no-break spaces."""
    return F.trim(name)


def member_key(name: Column | str) -> Column:
    """Return a dimension member's natural key, ignoring case and trailing spaces."""
    return F.lower(F.rtrim(name))


def trimmed_key(name: Column | str) -> Column:
    """Return the join key for XML blocklists, ignoring case and leading or trailing spaces."""
    return F.lower(trim_name(name))


def normalize_name(name: Column | str) -> Column:
    """Return the join key for text blocklists, ignoring case, spaces, tabs and no-break spaces."""
    return remove_characters(F.lower(name), STRAY_SPACING)


def canonical_spelling(name: Column | str) -> Column:
    """Aggregate a dimension member's names to one canonical spelling, regardless of row order."""
    return F.min(F.rtrim(name))


def is_valid_identifier(code: Column | str) -> Column:
    """Check that a post code or contract number has a digit, unlike placeholders like ``N/A``."""
    return F.rlike(code, F.lit("[0-9]"))


def identifying_code(code: Column | str) -> Column:
    """Normalize a post code or contract number, returning null for placeholders."""
    return F.when(is_valid_identifier(code), normalize_name(code))
