"""Row filters used at the start of most jobs. Both are pushed down to the Parquet scan."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull


def valid_rows(evaluations: DataFrame) -> DataFrame:
    """Return the rows of a clean table that passed validation."""
    return evaluations.filter("data_valid")


def filter_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this supports predicate pushdown."""
    for column in columns:
        df = df.filter(isnotnull(column))
    return df
