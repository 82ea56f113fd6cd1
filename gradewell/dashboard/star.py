"""Split the reporting table into a star schema of fact and dimension tables.

A dimension member's surrogate key is a hash of its name, so facts get their keys without a join or shuffle
and keys are stable across builds. With billions of names some hashes will collide. All but the first name
in each collision are rehashed, and only those few members need a lookup join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from gradewell.operators.reshape import stack_rows
from gradewell.operators.skew import lookup_join
from gradewell.schema import NAME_COLUMNS
from gradewell.storage.scratch import checkpoint

MEMBER_KEY_COLUMNS = ("dimension", "member_key")


def hash_key(name: Column, attempt: Column) -> Column:
    """Hash a name and a zero-based attempt number into a surrogate key."""
    return xxhash64(name, attempt)


def assign_surrogate_keys(evaluations: DataFrame) -> DataFrame:
    """Assign each agent, team, supervisor and process a `member_key` that is unique within its `dimension`."""
    names = evaluations.unpivot([], NAME_COLUMNS, "dimension", "member_name").distinct()
    members = names.withColumn("attempt", lit(0))
    priority = struct("attempt", "member_name")
    while True:
        members = checkpoint(
            members.withColumn(
                "member_key", hash_key(col("member_name"), col("attempt"))
            )
        )
        key_counts = members.groupBy(*MEMBER_KEY_COLUMNS).agg(
            count("*").alias("n_claims"), F.min(priority).alias("owner")
        )
        collisions = key_counts.filter(col("n_claims") > 1)
        if collisions.isEmpty():
            return members
        needs_rehash = coalesce(priority != col("owner"), lit(False))
        members = lookup_join(
            members, checkpoint(collisions), MEMBER_KEY_COLUMNS
        ).select(
            "dimension",
            "member_name",
            (col("attempt") + needs_rehash.cast("int")).alias("attempt"),
        )


def dimension_table(members: DataFrame, dimension: str) -> DataFrame:
    """Select one dimension from the output of `assign_surrogate_keys` as `<dimension>_key` and `<dimension>`."""
    return members.filter(col("dimension") == dimension).select(
        col("member_key").alias(f"{dimension}_key"), col("member_name").alias(dimension)
    )


def build_fact_table(evaluations: DataFrame, members: DataFrame) -> DataFrame:
    """Replace the four name columns in the evaluations with the keys from `assign_surrogate_keys`."""
    rehashed_members = members.filter(col("attempt") > 0)
    rehashed_dimensions = {
        dimension
        for (dimension,) in rehashed_members.select("dimension").distinct().collect()
    }
    facts = evaluations
    for dimension in NAME_COLUMNS:
        key = hash_key(col(dimension), lit(0))
        if dimension in rehashed_dimensions:
            facts = lookup_join(
                facts, dimension_table(rehashed_members, dimension), [dimension]
            )
            key = coalesce(f"{dimension}_key", key)
        facts = facts.withColumn(f"{dimension}_key", key)
    return facts.select(
        *(
            f"{column}_key" if column in NAME_COLUMNS else column
            for column in evaluations.columns
        )
    )


def summarize_key_usage(facts: DataFrame) -> DataFrame:
    """Return the row count and the first and last date for each dimension key in the fact table."""
    keys = stack_rows(
        MEMBER_KEY_COLUMNS,
        [(dimension, col(f"{dimension}_key")) for dimension in NAME_COLUMNS],
    )
    return (
        facts.select(keys, "eval_date")
        .groupBy(*MEMBER_KEY_COLUMNS)
        .agg(
            count("*").alias("fact_rows"),
            F.min("eval_date").alias("first_date"),
            F.max("eval_date").alias("last_date"),
        )
    )
