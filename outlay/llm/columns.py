"""Column expressions and passthrough column handling shared by the operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_id() -> Column:
    """Return the ``doc_id`` column as a 64-bit integer."""
    return F.col("doc_id").cast("bigint")


def document_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def document_key() -> Column:
    """Return a non-null join key: the document id, falling back to a hash of the text."""
    return F.coalesce(document_id(), F.xxhash64(document_text()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), body)[0]


class PassthroughColumns:
    """Passes a DataFrame's columns through an operator under positional aliases.

    The aliases prevent collisions with the operator's working columns for any input names,
    including duplicates. ``added`` lists the operator's output columns: each replaces an input
    column of the same name in place, or is otherwise appended.
    """

    def __init__(self, docs_df: DataFrame, added: Sequence[str] = ()):
        self._docs = docs_df
        self._places = [f"carried_{index}" for index in range(len(docs_df.columns))]
        replacements = {name.lower(): name for name in added}
        self._final_names = {
            replacements.get(name.lower(), alias): replacements.get(name.lower(), name)
            for alias, name in zip(self._places, docs_df.columns)
        } | dict(zip(added, added))

    def set_aside(self, **working_columns: Column) -> DataFrame:
        """Select the passthrough columns under their aliases, followed by ``working_columns``."""
        renamed_df = self._docs.select("*", *working_columns.values()).toDF(
            *self._places, *working_columns
        )
        return renamed_df.drop(
            *(alias for alias in self._places if alias not in self._final_names)
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Restore the original column names, keeping added columns and dropping working columns."""
        return df.select(*self._final_names).toDF(*self._final_names.values())
