"""Audits of blocklist contents, excluded payments and possible missed matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.evaluation import evaluate_once
from outlay.functions.money import sum_counts, payment_aggregates, total
from outlay.functions.names import member_key, normalize_name, trimmed_key
from outlay.operators.cleaning import add_clean_columns
from outlay.operators.dimensions import distinct_names
from outlay.operators.screening import (
    KEPT,
    NAME_LIST,
    XML_LIST,
    BlockedNames,
    clean_and_screen,
)
from outlay.operators.similarity import fuzzy_join
from outlay.operators.skew import build_lookup_table
from outlay.operators.star import reaggregate_spend
from outlay.sources.scratch import materialize

# Match levels between an XML entry and a payment: name only, plus entity, plus expense area.
SCOPES = ("elsewhere", "listed_entity", "listed_area")


def filter_suppliers_by_name(staged: DataFrame, names: DataFrame) -> DataFrame:
    """Return the distinct suppliers found in ``names``, ignoring case and trailing spaces."""
    listed_keys = names.select(member_key("supplier_name").alias("member")).distinct()
    return (
        distinct_names(staged, "supplier")
        .join(listed_keys, "member", "left_semi")
        .select("supplier")
    )


def find_blocklist_matches(staged: DataFrame, typed_names: DataFrame) -> DataFrame:
    """Return one row per payment and matching typed entry, as an audit trail for exclusions."""
    entries = typed_names.selectExpr("supplier_name AS listed_name")
    join_condition = normalize_name("supplier") == normalize_name("listed_name")
    return staged.select("supplier").join(entries, join_condition)


def _entry_counts() -> list[Column]:
    in_xml = F.col("in_xml")
    return [
        F.count_if(in_xml).alias("xml_entries"),
        F.count_if(~in_xml).alias("typed_entries"),
    ]


def count_entries(blocklist: BlockedNames) -> DataFrame:
    """Return one row of entry counts by list type, including duplicate and nameless entries."""
    return blocklist.entries().agg(*_entry_counts())


def count_excluded(cleaned: DataFrame, blocklist: BlockedNames) -> DataFrame:
    """Return one row counting the rows each screening pass would exclude and the rows retained."""
    suppliers = blocklist.with_outcome(cleaned.groupBy("supplier").count())
    return suppliers.agg(
        *(
            sum_counts(F.when(F.col("outcome") == outcome, F.col("count"))).alias(
                f"{outcome}_rows"
            )
            for outcome in (XML_LIST, NAME_LIST, KEPT)
        )
    )


def compare_blocklists(blocklist: BlockedNames) -> DataFrame:
    """Count entries per normalized name and list type, to show names missing from either type."""
    name_key = normalize_name("supplier_name").alias("name_key")
    counts = blocklist.entries().dropna().groupBy(name_key).agg(*_entry_counts())
    listed_in = (
        F.when(F.col("typed_entries") == 0, "xml_only")
        .when(F.col("xml_entries") == 0, "typed_only")
        .otherwise("both")
    )
    return counts.withColumn("listed_in", listed_in)


def reconcile_load(staged: DataFrame, blocklist: BlockedNames) -> DataFrame:
    """Return row count and spend per file and outcome: blank, blocked by either list, or kept."""
    return (
        clean_and_screen(staged, blocklist)
        .groupBy("source_file", "outcome")
        .agg(
            F.count("*").alias("row_count"), total("clean_amount").alias("total_amount")
        )
    )


def summarize_blocked_spend(staged: DataFrame, blocklist: BlockedNames) -> DataFrame:
    """Summarize the spend excluded from the warehouse for each blocked supplier."""
    excluded = add_clean_columns(
        blocklist.with_outcome(staged).filter(F.col("outcome") != KEPT)
    )
    payment_count, total_spend = payment_aggregates("clean_amount")
    # A plain groupBy would reuse the screening shuffle, leaving a skewed supplier key in one task.
    return build_lookup_table(
        excluded,
        [normalize_name("supplier").alias("name_key")],
        payment_count,
        F.count_if(F.col("outcome") == XML_LIST).alias("xml_count"),
        total_spend,
        F.min("clean_date").alias("first_date"),
        F.max("clean_date").alias("last_date"),
    )


def summarize_spend_by_scope(cleaned: DataFrame, entries: DataFrame) -> DataFrame:
    """Aggregate payments and spend by XML-listed supplier and most specific matching ``scope``.

    A missing attribute in an entry acts as a wildcard. Payments are pre-aggregated by name, entity
    and area, and each group is joined on the seven keys that could match it, so the join does not
    fan out however often a supplier is listed.
    """
    key_columns = ["name_key", "entity", "expense_area"]
    entity = F.col("entity")
    area = F.col("expense_area")
    wildcard = F.lit(None).cast("string")

    def normalize_keys(supplier_column: str) -> list[Column]:
        return [
            trimmed_key(raw).alias(name)
            for raw, name in zip([supplier_column, *key_columns[1:]], key_columns)
        ]

    def explode_join_keys(entities: list[Column], areas: list[Column]) -> Column:
        patterns = [
            (0, wildcard, wildcard),
            *((1, entity_key, wildcard) for entity_key in entities),
        ]
        patterns += [
            (2, entity_key, area_key) for entity_key in entities for area_key in areas
        ]
        keys = (
            F.struct(F.lit(level), "name_key", *attributes)
            for level, *attributes in patterns
        )
        key_schema = (
            "struct<closeness: int, name: string, entity: string, area: string>"
        )
        return F.explode(F.array(*(key.cast(key_schema) for key in keys))).alias(
            "cover"
        )

    listed_keys = entries.select(normalize_keys("supplier_name")).dropna(
        subset="name_key"
    )
    listed_keys = listed_keys.select(explode_join_keys([entity], [area])).distinct()
    totals = cleaned.groupBy(normalize_keys("supplier")).agg(
        *payment_aggregates("clean_amount")
    )
    matched = totals.select(
        "*", explode_join_keys([entity, wildcard], [area, wildcard])
    ).join(listed_keys, "cover")
    scope = F.lit(list(SCOPES))[F.max("cover.closeness")].alias("scope")
    return reaggregate_spend(
        matched.groupBy(totals.columns).agg(scope), ["name_key", "scope"]
    )


def find_fuzzy_matches(staged: DataFrame, typed_names: DataFrame) -> DataFrame:
    """Find unlisted suppliers within edit distance 2 of a typed entry, using normalized names."""

    def distinct_name_keys(df: DataFrame, column: str) -> DataFrame:
        key = evaluate_once(normalize_name(column)).alias("key")
        return df.select(column).distinct().select(key).filter("key != ''").distinct()

    listed_keys = distinct_name_keys(typed_names, "supplier_name")
    unlisted_keys = materialize(
        distinct_name_keys(staged, "supplier").join(listed_keys, "key", "left_anti"),
        "names",
    )
    return fuzzy_join(unlisted_keys, listed_keys).toDF(
        "name_key", "listed_key", "distance"
    )
