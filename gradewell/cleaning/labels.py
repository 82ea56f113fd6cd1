"""Profile label spelling variants, both those that normalisation merges and those it leaves distinct."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lower,
    regexp_replace,
    struct,
    when,
)

from gradewell.functions.text import clean_label
from gradewell.operators.skew import lookup_join
from gradewell.schema import LABEL_COLUMNS, NAME_COLUMNS
from gradewell.storage.scratch import checkpoint

_LABEL_KEY = ("column_name", "clean_value")
_SPACING_AND_PUNCTUATION = r"[\p{IsWhite_Space}\p{P}]+"


def count_label_spellings(raw_df: DataFrame) -> DataFrame:
    """Return each raw label with its row count, normalised value and the number of spellings sharing that value."""
    spellings = checkpoint(_count_raw_values(raw_df, LABEL_COLUMNS))
    inconsistent_labels = (
        spellings.groupBy(*_LABEL_KEY)
        .agg(count("*").alias("n_spellings"))
        .filter(col("n_spellings") > 1)
    )
    return lookup_join(spellings, checkpoint(inconsistent_labels), _LABEL_KEY).fillna(
        {"n_spellings": 1}
    )


def find_name_variants(raw_df: DataFrame) -> DataFrame:
    """Map normalised names that differ only in whitespace or punctuation to the most frequent one, `likely_name`.

    Cleaning preserves internal whitespace, so a double space creates a separate team, which can easily rank
    best or worst on a single evaluation. Frequency ties go to the shorter name.
    """
    name_counts = (
        _count_raw_values(raw_df, NAME_COLUMNS)
        .groupBy(*_LABEL_KEY)
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    match_key = lower(regexp_replace("clean_value", _SPACING_AND_PUNCTUATION, ""))
    name_counts = checkpoint(name_counts.withColumn("bare_name", match_key))

    group_keys = ["column_name", "bare_name"]
    canonical_name = F.min(
        struct(-col("n_rows"), length("clean_value"), "clean_value")
    )["clean_value"]
    variant_groups = (
        name_counts.groupBy(*group_keys)
        .agg(
            canonical_name.alias("likely_name"),
            F.max("n_rows").alias("likely_rows"),
            count("*").alias("n_names"),
        )
        .filter(col("n_names") > 1)
    )
    variants = lookup_join(
        name_counts, checkpoint(variant_groups), group_keys, "inner"
    ).filter(col("clean_value") != col("likely_name"))
    return variants.select(*_LABEL_KEY, "n_rows", "likely_name", "likely_rows")


def _count_raw_values(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per distinct raw value in `columns`. Aggregating first means each value is normalised only once."""
    supervisor_label, default_label = (
        clean_label(column, source="raw_value") for column in ("supervisor", "agent")
    )
    clean_value = when(col("column_name") == "supervisor", supervisor_label).otherwise(
        default_label
    )
    return (
        raw_df.unpivot([], columns, "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(clean_value.alias("clean_value"), count("*").alias("n_rows"))
    )
