"""Screen payments against the supplier blocklists.

The XML lists match a raw supplier name on its trimmed form, the typed list on its normalized form.
Both are DataFrames with a ``supplier_name`` column. Spark broadcasts small lists, and otherwise
uses a shuffle join that splits the skewed supplier across tasks. Wide rows can first be
prescreened with a fixed-size Bloom filter, so that most of them skip that shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.names import normalize_name, trimmed_key
from outlay.operators.cleaning import NameMask, add_clean_columns, is_blank
from outlay.operators.skew import build_lookup_table, will_broadcast
from outlay.operators.staging import union_all

# Screening outcomes for a staged row.
BLANK = "blank"
XML_LIST = "xml_list"
NAME_LIST = "name_list"
KEPT = "kept"
# A row that matched the Bloom filter and still needs exact screening.
UNDECIDED = "undecided"

# Bloom filter size in 64-bit words. Longer lists leave more rows undecided, never wrongly blocked.
_FILTER_WORDS = 2**19


@dataclass(frozen=True)
class BlockedNames:
    """The XML and typed supplier blocklists. An omitted list blocks nothing."""

    xml: DataFrame | None = None
    typed: DataFrame | None = None

    def entries(self) -> DataFrame:
        """Return every ``supplier_name`` from both blocklists, with an ``in_xml`` flag."""
        return union_all(
            names.select("supplier_name", F.lit(in_xml).alias("in_xml"))
            for names, in_xml in ((self.xml, True), (self.typed, False))
            if names is not None
        )

    def with_outcome(self, rows: DataFrame, column: str = "supplier") -> DataFrame:
        """Add an ``outcome`` to every row: the first type of blocklist it matches, or ``kept``.

        Names with the same trimmed form also have the same normalized form, so one join on the
        latter covers both blocklists, and wide rows are shuffled at most once.
        """
        if self.xml is None and self.typed is None:
            return rows.withColumn("outcome", F.lit(KEPT))
        blocklist = self._listings()
        outcome = (
            F.when(F.array_contains("xml_spacings", trimmed_key(column)), XML_LIST)
            .when(F.col("is_typed"), NAME_LIST)
            .otherwise(KEPT)
        )
        joined = rows.join(
            blocklist, normalize_name(column) == F.col("listed_key"), "left"
        )
        return joined.withColumn("outcome", outcome).drop(*blocklist.columns)

    def exclude(self, rows: DataFrame, column: str = "supplier") -> DataFrame:
        """Drop the rows that match a blocklist. A null supplier is never blocked."""
        return (
            self.with_outcome(rows, column)
            .filter(F.col("outcome") == KEPT)
            .select(*rows.columns)
        )

    def would_shuffle(self, rows: DataFrame) -> bool:
        """Check whether the blocklists are too large for ``with_outcome`` to broadcast."""
        if self.xml is None and self.typed is None:
            return False
        return not will_broadcast(rows, self._listings())

    def sift(self, rows: DataFrame, column: str = "supplier") -> DataFrame:
        """Set ``outcome`` without shuffling rows: kept on a Bloom filter miss, else undecided."""
        blocked_hashes = self.entries().select(
            F.xxhash64(normalize_name("supplier_name")).alias("hash")
        )
        word_index, bitmask = _bloom_filter_position(F.col("hash"))
        bloom_filter = blocked_hashes.groupBy(word_index.alias("listed_word")).agg(
            F.bit_or(bitmask).alias("listed_bits")
        )

        hashed = rows.withColumn("name_hash", F.xxhash64(normalize_name(column)))
        word_index, bitmask = _bloom_filter_position(F.col("name_hash"))
        joined = hashed.join(
            F.broadcast(bloom_filter), word_index == F.col("listed_word"), "left"
        )
        outcome = F.when(
            F.col("listed_bits").bitwiseAND(bitmask) == bitmask, UNDECIDED
        ).otherwise(KEPT)
        return joined.withColumn("outcome", outcome).drop(
            "name_hash", *bloom_filter.columns
        )

    def _listings(self) -> DataFrame:
        in_xml = F.col("in_xml")
        return build_lookup_table(
            self.entries(),
            [normalize_name("supplier_name").alias("listed_key")],
            # One element per whitespace variant of the name, however often it is listed.
            F.collect_set(F.when(in_xml, trimmed_key("supplier_name"))).alias(
                "xml_spacings"
            ),
            F.bool_or(~in_xml).alias("is_typed"),
        )


def _bloom_filter_position(name_hash: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for a name hash."""

    def bit(shift: int) -> Column:
        bit_index = F.shiftright(name_hash, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)

    return F.pmod(name_hash, F.lit(_FILTER_WORDS)), bit(40).bitwiseOR(
        bit(46)
    ).bitwiseOR(bit(52))


def clean_and_screen(
    staged: DataFrame, blocked_names: BlockedNames, mask: NameMask = NameMask()
) -> DataFrame:
    """Add the typed columns and an ``outcome`` to every staged row: blank, blocklisted or kept.

    The typed columns are added last to keep them out of any shuffle.
    """
    return _add_outcome_and_clean_columns(blocked_names.with_outcome(staged), mask)


def clean_and_prescreen(
    staged: DataFrame, blocked_names: BlockedNames, mask: NameMask = NameMask()
) -> DataFrame:
    """Like ``clean_and_screen``, but avoid the shuffle by leaving possible matches undecided."""
    return _add_outcome_and_clean_columns(blocked_names.sift(staged), mask)


def _add_outcome_and_clean_columns(screened: DataFrame, mask: NameMask) -> DataFrame:
    outcome = F.when(is_blank(), BLANK).otherwise(F.col("outcome"))
    return add_clean_columns(screened.withColumn("outcome", outcome), mask)
