"""Key and referential integrity checks for the star schema, as Parquet enforces no constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.money import sum_counts
from outlay.operators.staging import union_all
from outlay.operators.star import DIMENSIONS, Dimension, StarSchema


def check_keys(star: StarSchema) -> DataFrame:
    """Per dimension: null, repeated and unused keys, repeated values, and facts without a member.

    The facts are read once. Keys from facts and from members are counted side by side, which
    takes the place of four outer joins.
    """

    def tagged_key(dimension: Dimension) -> list[Column]:
        return [
            F.lit(dimension.table).alias("dimension"),
            F.col(dimension.key).alias("key"),
        ]

    fact_keys = F.array(*(F.struct(tagged_key(dimension)) for dimension in DIMENSIONS))
    members = union_all(
        star[d].select(
            *tagged_key(d), d.identity(d.value).cast("string").alias("value")
        )
        for d in DIMENSIONS
    )
    # Placeholders count as neither fact nor member, and ensure a row for empty, unused dimensions.
    placeholders = star.facts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit([d.table for d in DIMENSIONS])).alias("dimension"),
        F.lit(None).alias("key"),
        F.lit(None).alias("is_fact"),
    )
    all_keys = union_all(
        [
            star.facts.select(F.inline(fact_keys), F.lit(True).alias("is_fact")),
            members.select("dimension", "key", F.lit(False).alias("is_fact")),
            placeholders,
        ]
    )
    per_key = all_keys.groupBy("dimension", "key").agg(
        F.count_if("is_fact").alias("facts"),
        F.count_if(~F.col("is_fact")).alias("rows"),
    )
    fact_count = F.col("facts")
    member_count = F.col("rows")
    is_null_key = F.isnull("key")
    findings = per_key.groupBy("dimension").agg(
        sum_counts(member_count).alias("members"),
        sum_counts(F.when(is_null_key, member_count)).alias("null_keys"),
        sum_counts(F.when(~is_null_key & (member_count > 1), member_count - 1)).alias(
            "repeated_keys"
        ),
        sum_counts(F.when(is_null_key | (fact_count == 0), member_count)).alias(
            "unused_members"
        ),
        sum_counts(F.when(is_null_key, fact_count)).alias("null_key_facts"),
        sum_counts(F.when(~is_null_key & (member_count == 0), fact_count)).alias(
            "orphan_facts"
        ),
    )
    distinct_counts = members.groupBy("dimension").agg(
        F.count_distinct("value").alias("distinct_values")
    )
    return findings.join(distinct_counts, "dimension", "left").select(
        "dimension",
        "members",
        "null_keys",
        "repeated_keys",
        (F.col("members") - F.zeroifnull("distinct_values")).alias("repeated_values"),
        "unused_members",
        "null_key_facts",
        "orphan_facts",
    )
