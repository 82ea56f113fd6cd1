"""Resolve and read the input tables.

To allow jobs to be chained, a location can be any of:

* a directory that contains the table as `<name>.parquet`,
* the output directory of a job that published a table with that name,
* a direct path to the table, ending in `.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession

from gradewell.errors import ConflictError, MissingInputError
from gradewell.operators.filters import valid_rows
from gradewell.schema import TABLE_SCHEMAS
from gradewell.storage import files
from gradewell.storage.releases import DELTA_BUCKET, Release, current_release


def _resolve_table(spark: SparkSession, location: str, name: str) -> str | Release:
    """Return the table's path or the release that contains it. Raises `MissingInputError` if neither exists."""
    location = str(location).rstrip("/")
    path = location if location.endswith(".parquet") else f"{location}/{name}.parquet"
    if files.exists(spark, path):
        return path
    release = current_release(spark, location)
    if name not in release.tables:
        raise MissingInputError(f"the table {name} was not found at {location}")
    return release


def table_paths(
    spark: SparkSession, location: str, name: str, with_deltas: bool = False
) -> list[str]:
    """Return the paths of a table's Parquet files or directories.

    Raises `ConflictError` if the table has deltas and `with_deltas` is false, as its files include superseded rows.
    """
    source = _resolve_table(spark, location, name)
    if isinstance(source, str):
        return [source]
    if source.paths(name, {DELTA_BUCKET}) and not with_deltas:
        raise ConflictError(
            f"the files of {name} at {location} hold replaced rows; compact it first"
        )
    return source.paths(name)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read an input table, selecting only the columns in its declared schema."""
    schema = TABLE_SCHEMAS[name]
    source = _resolve_table(spark, location, name)
    df = (
        spark.read.schema(schema).parquet(source)
        if isinstance(source, str)
        else source.read(name)
    )
    return df if df.columns == schema.names else df.select(*schema.names)


def read_with_inferred_schema(
    spark: SparkSession, location: str, name: str
) -> DataFrame:
    """Read an input table with the schema inferred from its files, for jobs that validate the schema."""
    source = _resolve_table(spark, location, name)
    return spark.read.parquet(source) if isinstance(source, str) else source.read(name)


def read_raw(spark: SparkSession, location: str) -> DataFrame:
    """Read the grading tool's raw evaluations, which are typed but may contain duplicates, nulls and invalid values."""
    return read_table(spark, location, "evaluations_raw")


def read_evaluations(spark: SparkSession, location: str) -> DataFrame:
    """Read the cleaned reporting table, including both valid and invalid rows."""
    return read_table(spark, location, "evaluations")


def read_valid(spark: SparkSession, location: str) -> DataFrame:
    """Read the rows of the cleaned reporting table that passed validation. These are the input to the analyses."""
    return valid_rows(read_evaluations(spark, location))


def read_updates(spark: SparkSession, location: str) -> DataFrame:
    """Read late-arriving and updated evaluations that have yet to be applied to the reporting table."""
    return read_table(spark, location, "evaluation_updates")


def read_slicers(spark: SparkSession, location: str) -> DataFrame:
    """Read the dashboard's saved filter settings."""
    return read_table(spark, location, "dashboard_slicers")
